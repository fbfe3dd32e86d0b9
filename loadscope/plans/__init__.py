"""Jobs: each reads the tables of a data folder and runs one analysis.

Every job is a function ``(spark, data_dir) -> DataFrame``.  ``data_dir`` is
a folder holding one parquet table per name (``snapshots``,
``session_samples``, ...).  Parameters default to the dashboard's and the
search recipes' values; call the operators in ``loadscope.operators``
directly to change them.
"""
