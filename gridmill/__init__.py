"""gridmill: reusable Spark DataFrame operators and end-to-end data jobs.

The package is organised by what a piece of code does:

* ``sources``   - readers for tables, delimited text, JSON, LIBSVM, and sinks
                  (tables, JDBC, Kafka).
* ``functions`` - Column-level scalar functions (text cleaning, dates, money).
* ``operators`` - DataFrame-to-DataFrame relational and text operators.
* ``models``    - feature preparation, MLlib model fitting and evaluation.
* ``streaming`` - Structured Streaming sources, stateful aggregates and sinks.
* ``plans``     - end-to-end jobs composed from the above, each with a
                  ``*_query(spark, root)`` entry point over a folder of tables.
* ``run``       - a command-line runner that writes any of those jobs' results
                  as parquet (``python -m gridmill.run --list``).

Everything is expressed with the DataFrame API so Catalyst plans it and the work
runs on the executors; only model-sized values ever reach the driver.
"""

__all__ = ["sources", "functions", "operators", "models", "streaming", "plans"]
