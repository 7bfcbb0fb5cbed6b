"""Pipeline jobs that read sources, run transformations, and write and validate the results."""
