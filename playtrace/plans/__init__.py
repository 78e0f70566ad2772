"""Jobs: each takes a Spark session and the folder of source tables and returns a DataFrame."""
