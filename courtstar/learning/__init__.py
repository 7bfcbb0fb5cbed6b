"""MLlib models trained on match data: outcomes, durations and serving styles."""
