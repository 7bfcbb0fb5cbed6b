"""Player ratings, computed iteratively from the graph of match results."""
