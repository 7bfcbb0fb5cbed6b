"""Entity resolution for player ids and name variants that refer to the same person."""
