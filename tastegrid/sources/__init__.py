"""Read input tables, write files, and manage intermediate and versioned tables."""
