"""DataFrame-to-DataFrame operators: attempts, flattening, models and graphs."""
