"""DataFrame transforms and aggregations over topic records and readings."""
