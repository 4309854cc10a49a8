"""Column expressions for names, labels, paths, times and restore statements."""
