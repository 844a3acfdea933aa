"""Named jobs: each reads the event tables under a base folder and returns a DataFrame.

Every function has the signature ``(spark, base) -> DataFrame``; ``base`` is
the folder holding the tables as ``<name>.parquet``. Reference SQL for a
query, where its result can be stated in SQL, is a constant beside it.
"""
