"""End-to-end jobs over a folder of tables. Every job takes ``(spark, data_dir, ...)``."""
