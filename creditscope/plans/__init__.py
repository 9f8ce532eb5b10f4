"""End-to-end jobs over a folder of raw tables; each job is ``(spark, data_dir) -> DataFrame``."""
