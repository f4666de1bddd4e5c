"""DataFrame-to-DataFrame operators: parsing, merging, features, checks and evaluation."""
