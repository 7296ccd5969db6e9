"""Where data comes from (landing tables, NDJSON files) and where it goes."""
