"""DataFrame operators: deduplication, features, profiling, quality checks, sketches, ranking."""
