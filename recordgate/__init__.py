"""recordgate: labelled-record datasets as Spark DataFrame jobs.

Records live in datasets; each record may carry a security label, an
attribute expression that decides which readers may see it.  The package
loads CSV and JSON uploads into datasets, labels records from dataset
settings, filters what a reader may see, counts, pages, searches and
updates records -- all as DataFrame plans that Catalyst optimises and
that run unchanged from a laptop to a large cluster.

Layout:

* ``functions``  -- column expressions (label rule, search terms, CSV/JSON text).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- table and file readers.
* ``sinks``      -- dataset store: create, append, replace, receipts.
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- incremental versions of the jobs (Structured Streaming).
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
