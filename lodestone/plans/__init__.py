"""Named jobs: each reads its input tables from a folder and returns the result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one ``<table>.parquet`` per input
table. Jobs that also write outputs have a ``write_*`` companion taking explicit output folders.
"""
