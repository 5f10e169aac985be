"""Column expressions shared by the operators: field lists, number parsing and formatting."""
