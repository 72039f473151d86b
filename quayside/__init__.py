"""quayside: change-data ingestion and data quality on Apache Spark.

The package is a library of ``DataFrame -> DataFrame`` operators with I/O at
the edges:

* ``sources``   - reading tables, CSV delivery lines, JSON change messages and
                  date-folder drops;
* ``functions`` - column expressions shared by everything else (strict date
                  parsing, version order, quality rules, CSV/JSON decoding);
* ``operators`` - deduplication, quality layers, validation, expectations,
                  upserts, reports and sketches;
* ``sinks``     - writers with a chosen file layout and table maintenance;
* ``streaming`` - micro-batch jobs built on Structured Streaming;
* ``plans``     - end-to-end jobs and reports over a folder of named tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
