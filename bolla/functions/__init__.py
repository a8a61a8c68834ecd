"""Column expressions shared by the operators, and the similarity ratio the name repair scores with."""
