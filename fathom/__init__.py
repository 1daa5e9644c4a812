"""fathom: table and stream analytics written on Spark's DataFrame, SQL and Structured Streaming APIs.

Subpackages:

* ``sources``   - readers and writers: Parquet tables, text lines, delimited, CSV, JSON, ORC,
                  JDBC, catalog tables, file inventories.
* ``functions`` - Column-expression helpers: tokenizers, JSON document access, parsers.
* ``operators`` - DataFrame -> DataFrame building blocks: text, graph, ranking, relational,
                  document filters, search, merges, versioned cells, keyed change logs.
* ``plans``     - complete jobs over named tables, each a function of (spark, root folder).
* ``streaming`` - micro-batch jobs on Structured Streaming with checkpointed, restartable sinks.
"""

__version__ = "0.1.0"
