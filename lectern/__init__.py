"""lectern: catalogue and reader-activity analytics as Spark DataFrame jobs.

The package turns knowledge-graph extracts into author and text catalogues,
merges and links those records, serves browse, search and report queries over
them, summarises reader engagement and applies batches of user changes.

Layout:

* ``sources``   typed table scans, sinks, request-log parsing, XML records
* ``functions`` column expressions (labels, dates, entity ids, sets, text)
* ``operators`` DataFrame -> DataFrame operators grouped by subject
* ``plans``     multi-step jobs that write new snapshots
* ``streaming`` Structured Streaming jobs that keep results current
* ``jobs``      one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
