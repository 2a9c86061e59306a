"""Column expressions shared by the operators (tokenizing, lenient numbers, names, time)."""
