"""Column expressions shared by the operators (parsing, arithmetic, rules)."""
