"""Column expressions that split export lines and parse their values."""
