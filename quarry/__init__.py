"""quarry: flow-bill, staff, history, site, graph, text and event-log jobs on Spark.

Every job is a plain function over DataFrames.  The ``plans`` package holds
the runnable jobs that take ``(spark, tables_dir)``; ``sources``, ``operators``,
``functions`` and ``streaming`` hold the pieces they are built from.
"""

__version__ = "0.1.0"
