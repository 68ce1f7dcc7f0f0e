"""Column expressions: time arithmetic, JSON serialisation, Avro primitives and string helpers."""
