"""Jobs over stored tables: each takes a SparkSession and a tables folder and returns a DataFrame."""
