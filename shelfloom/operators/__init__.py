"""DataFrame-to-DataFrame transformations that write nothing except scratch tables."""
