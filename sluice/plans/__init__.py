"""Jobs: each takes a Spark session and the folder of landing tables and returns a DataFrame."""
