"""Schema definitions, readers, text formats and table sinks."""
