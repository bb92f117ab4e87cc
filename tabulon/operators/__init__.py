"""DataFrame building blocks: joins, positions, aggregates, folds and feature stages."""
