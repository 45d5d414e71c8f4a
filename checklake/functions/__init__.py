"""Column expressions for nested field access, type conversion, dates, money and text."""
