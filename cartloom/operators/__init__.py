"""DataFrame operators: joins, features, cleaning, statistics and metrics."""
