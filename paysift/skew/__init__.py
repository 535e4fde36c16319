"""Window functions, exact quantiles and joins that handle data skew from hot keys."""
