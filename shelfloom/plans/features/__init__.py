"""Feature tables with one row per product, link or review."""
