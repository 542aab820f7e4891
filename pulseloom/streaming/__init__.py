"""Live views of the fact tables, maintained by restartable Structured Streaming queries."""
