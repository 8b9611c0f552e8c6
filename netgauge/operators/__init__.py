"""DataFrame-in, DataFrame-out operators for capture metrics."""
