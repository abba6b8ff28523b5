"""Jobs over the graph of also-viewed links."""
