"""Sources: warehouse tables and the distributed HTTP fetch."""
