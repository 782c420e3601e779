"""Jobs that ingest source files and records into the lake, the warehouse and databases."""
