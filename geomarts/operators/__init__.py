"""Custom DataFrame operators: spatial joins, skew-resistant windows and graph algorithms."""
