"""End-to-end jobs.  Each module holds the jobs of one domain, the ``*_query``
entry points that run them over a folder of tables, and SQL stating what the
results must be (used by the tests as an independent check)."""
