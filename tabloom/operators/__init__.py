"""Table operators that take DataFrames and return DataFrames or bounded-size summaries."""
