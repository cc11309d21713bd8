"""The jobs. Each takes (spark, root, **params), where root is the folder
holding the tables, and returns a DataFrame without running it."""
