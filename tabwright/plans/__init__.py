"""Named jobs. Each takes ``(spark, base_dir)``, reads the raw tables it needs from
``base_dir`` and returns a DataFrame. SQL constants beside a job state the same result in
DuckDB's dialect over views named after the tables; the tests compare the two."""
