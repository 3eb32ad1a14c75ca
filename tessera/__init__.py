"""tessera: Spark jobs over a collaborative pixel-canvas log and domestic flight legs.

The package is organised by role:

* ``sources``   - reading and writing tables (CSV, Parquet, monthly extracts).
* ``functions`` - column expressions (timestamp, clock-time, colour and flag parsing).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (windows, filters,
  aggregates, skew-safe ordered sequences, quantiles, graph iterations).
* ``plans``     - the analytical jobs, one function per question, each taking a
  SparkSession and the folder that holds the input tables.
* ``streaming`` - Structured Streaming versions of the ingest and live reports.
"""

__version__ = "0.1.0"
