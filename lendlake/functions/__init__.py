"""Column-level helpers: schemas and casts, row orderings and display formats."""
