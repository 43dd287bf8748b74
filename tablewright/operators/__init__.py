"""DataFrame operators: relational, profiling, ranks, cleaning, features, models."""
