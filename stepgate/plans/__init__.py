"""One function per job, ``(spark, data_dir) -> DataFrame``, with reference SQL beside it."""
