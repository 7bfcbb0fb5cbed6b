"""Incrementally update stored tables from a new file without rebuilding them or reassigning keys."""
