"""Incremental table maintenance for incoming catalog updates and reviews."""
