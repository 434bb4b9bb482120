"""Column expressions: time arithmetic, strict JSON, Avro bodies, maps and numbers."""
