"""Jobs composed from operators: the daily pipeline over the lake tables, publish and backfill."""
