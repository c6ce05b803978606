"""The end-to-end jobs. Each is ``job(spark, root) -> DataFrame`` over the
source tables under ``root`` (``<table>.parquet``)."""
