"""Reading the input tables and the raw document store, and writing tables."""
