"""Models trained on order history. Each uses only data from strictly before its cutoff."""
