"""Named jobs.  Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as Parquet, and returns a DataFrame."""
