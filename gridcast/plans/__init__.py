"""Jobs of the demand study, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the study's tables as ``<name>.parquet``; jobs that store
results write under the session's store root (see :mod:`gridcast.sources.store`).
"""
