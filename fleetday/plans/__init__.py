"""Complete jobs.  Each takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` each) and returns the result DataFrame."""
