"""Column expressions shared by the operators: strict JSON, numeric text, paths."""
