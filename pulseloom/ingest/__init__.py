"""Jobs that ingest records from streams, posts and files, and export them."""
