"""Jobs that query, publish and archive warehouse tables."""
