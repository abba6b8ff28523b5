"""Data profiling and consistency checks for the typed tables."""
