"""Column expressions for timestamp arithmetic, text processing, message keys and Avro binary encoding."""
