"""DataFrame transformations. Each takes DataFrames and returns one; none modifies a stored table."""
