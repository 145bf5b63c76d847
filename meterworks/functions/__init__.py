"""Column expressions for parsing timestamps, numbers and CSV fields, and deriving trip features."""
