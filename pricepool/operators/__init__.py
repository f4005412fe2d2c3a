"""DataFrame operators: bucketing, legs, rates, pooling, indicators, top-k."""
