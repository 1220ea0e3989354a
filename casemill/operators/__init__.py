"""DataFrame operators that are generic over column names and robust to key skew."""
