"""Named queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

The directory contains the tables defined in :data:`termloom.sources.tables.SCHEMAS`. Queries that
write intermediate results use a new scratch path in the cluster's shared directory. Where a SQL
equivalent exists, it is in ``sql/<name>.sql``; see :func:`termloom.plans.sql.equivalent_sql`.
"""
