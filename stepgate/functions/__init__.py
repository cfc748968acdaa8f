"""Column expressions (JVM side) and byte codecs (inside Arrow tasks)."""
