"""Clean raw CSV lines and raw matches into complete, typed match records."""
