"""Ready-made runs of the library over a folder of input tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` dataset per input table, and returns a DataFrame. Runs
that write tables use a fresh folder below the session's checkpoint root.
"""
