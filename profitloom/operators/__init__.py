"""DataFrame -> DataFrame operators of the profit analytics."""
