"""Data sources and sinks: literals, ranges, delimited text, databases and Parquet."""
