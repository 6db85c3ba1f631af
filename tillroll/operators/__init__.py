"""DataFrame-to-DataFrame operators: cleaning, dimensions, keys, merges, reports, checks."""
