"""Raw data profiling to inform cleaning rules."""
