"""Column expressions for graph naming, text normalisation and record formatting."""
