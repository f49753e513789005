"""Reports computed from warehouse tables or directly from the feeds."""
