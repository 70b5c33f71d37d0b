"""End-to-end batch jobs that take paths and settings, write their outputs and return a run report."""
