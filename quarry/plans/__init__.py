"""End-to-end jobs.  Each public function takes ``(spark, data_dir, ...)``,
reads the landed tables under ``data_dir`` and returns a DataFrame."""
