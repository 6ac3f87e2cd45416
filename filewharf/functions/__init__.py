"""Column expressions, and the few per-file helpers for formats that SQL cannot read."""
