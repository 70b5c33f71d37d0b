"""Tests for the corpus operators. All addresses, numbers and credentials in these tests are synthetic."""
