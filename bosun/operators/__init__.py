"""DataFrame-in, DataFrame-out operators over the retail tables."""
