"""DataFrame-in, DataFrame-out operators: checks, comparisons and reshapes."""
