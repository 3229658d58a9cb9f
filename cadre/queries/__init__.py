"""Entry points that take ``(spark, data_dir)`` and run each job or report with default parameters.

``data_dir`` contains the Parquet input tables, named as in :data:`cadre.schemas.TABLE_SCHEMAS`.
Queries that publish output write to a new directory under ``spark.checkpoint.dir``. To customize
the parameters or output directory, call the underlying job or operator directly.
"""
