"""Domain-independent DataFrame-to-DataFrame operators that stay parallel under key skew."""
