"""Jobs that compute the results, one module per family of data work."""
