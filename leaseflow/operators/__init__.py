"""DataFrame-to-DataFrame transforms. Each takes and returns lazy DataFrames."""
