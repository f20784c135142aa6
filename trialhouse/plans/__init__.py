"""Report queries.

Each report takes ``(spark, source)``, where ``source`` is a directory of staging Parquet tables or
a ``Warehouse``, and returns a DataFrame. Reports never modify the warehouse.
"""
