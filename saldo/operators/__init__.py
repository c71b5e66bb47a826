"""Domain-independent relational operators that are robust to data skew."""
