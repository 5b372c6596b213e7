"""Jobs that ingest deliveries and update warehouse tables incrementally."""
