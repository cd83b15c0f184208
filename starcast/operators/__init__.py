"""DataFrame-to-DataFrame operators: parsing, metrics, features, ranking, statistics, models."""
