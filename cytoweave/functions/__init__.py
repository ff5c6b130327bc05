"""Column expressions for gene expression, geometry, vectors and statistics."""
