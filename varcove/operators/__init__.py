"""DataFrame operators: flattening, conforming, merging, checks and reports."""
