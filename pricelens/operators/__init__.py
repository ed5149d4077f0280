"""DataFrame-in, DataFrame-out operators: cleaning, validation, matching,
metrics, correlations and reporting queries."""
