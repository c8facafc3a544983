"""chillgrid: trusted retail and cold-chain metrics on Apache Spark.

The package turns raw distributor feeds (till lines, refrigerated-truck
telemetry, warehouse scans and ERP change logs) into clean tables, marts,
KPIs and a data-quality report, all as lazy DataFrame plans.

Layout:

* ``sources``   - declared schemas, table and landing-zone readers and writers
* ``functions`` - column expressions (time, calendar, units, keys)
* ``operators`` - DataFrame -> DataFrame business operators
* ``plans``     - jobs that compose operators and publish tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
