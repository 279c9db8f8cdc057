"""Column expressions for timestamps, monetary amounts, seeded random values, JSON and Avro."""
