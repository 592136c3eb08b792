"""DataFrame operators: each takes and returns DataFrames, composable with ``df.transform``."""
