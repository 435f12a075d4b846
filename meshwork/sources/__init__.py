"""Reading and writing: line tables and text files, text sinks, versioned Parquet folders."""
