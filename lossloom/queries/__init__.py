"""Jobs and reports, each exposed as a function of ``(spark, sf_dir)`` that returns a DataFrame.

``sf_dir`` is a directory with one ``<table>.parquet`` per table. Queries write any output to a new
directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL``
constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
