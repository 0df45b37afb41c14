"""Column expressions for timestamps, text, URLs, JSON, HTML and row validation."""
