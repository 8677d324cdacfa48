"""Domain-independent DataFrame operators: joins, ranking and reshaping."""
