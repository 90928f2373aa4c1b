"""Column-expression helpers: JSON text rules, URL building, run stamps."""
