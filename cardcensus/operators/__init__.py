"""Domain-independent DataFrame operators that are robust to key skew."""
