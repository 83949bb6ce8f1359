"""End-to-end jobs taking ``(spark, data_dir)``, where ``data_dir`` holds the service tables."""
