"""Reports on the facts and matches of both sources."""
