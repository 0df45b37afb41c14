"""Jobs that process stored crawler requests: extraction, traversal, caching and scheduling."""
