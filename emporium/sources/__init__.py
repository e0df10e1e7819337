"""Reading raw exports and storing warehouse tables."""
