"""starmart: star-schema retail analytics on Apache Spark.

The package reads a sales fact and its date, customer, product and store
dimensions, joins them, answers grouped reports, cleans and versions the
tables, stores them as managed tables, ingests them as streams and generates
repeatable synthetic stars. Every operator takes and returns lazy Spark
DataFrames; nothing is collected to the driver except single scalars.

Layout:

- ``sources``: table access, declared schemas, managed tables, raw text loads.
- ``functions``: column expressions (calendar keys, label cleanup, hashing).
- ``operators``: reusable DataFrame operators (star join, summaries,
  versioning, quality checks, sketches, windows, clustering, forecasting).
- ``plans``: the reports and warehouse jobs built from the operators.
- ``streaming``: Structured Streaming ingestion and running aggregates.
- ``jobs``: one entry point per job, taking a session and a data folder.
"""

__version__ = "0.1.0"
