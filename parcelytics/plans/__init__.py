"""End-to-end jobs. Each public function takes a ``SparkSession`` and the
folder holding the raw tables (one ``<table>.parquet`` each)."""
