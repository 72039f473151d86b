"""DataFrame operators: deduplication, layers, validation, expectations,
upserts, reports and sketches."""
