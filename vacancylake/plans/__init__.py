"""Analytics transformations that take and return DataFrames without reading or writing tables."""
