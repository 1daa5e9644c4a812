"""Complete jobs over named tables; each takes (spark, root) and returns a DataFrame."""
