"""DataFrame operators: preprocessing, splits, nearest-neighbour joins, regression and metrics."""
