"""Jobs: each reads the landed tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir, **options) -> DataFrame``.
"""
