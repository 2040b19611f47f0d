"""meridian: device telemetry ETL, private aggregation and regression as Spark jobs.

Subpackages:

* ``sources``   - stored tables, CSV, dated and sparse datasets, schema conformance
* ``sinks``     - clustered, dated, privacy-tagged outputs with retention
* ``functions`` - column expressions (address and number reading, dates, keyed noise)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - whole jobs over a folder of tables
* ``streaming`` - incremental forms of the daily jobs
"""

__version__ = "0.1.0"
