"""georange: range-aggregate analytics over spatial and multi-dimensional points on Spark.

The library answers whole workloads of radius, ball and box queries exactly with
one distributed join, prepares the point tables those queries run against,
generates reproducible query workloads, and trains clustered regression models
on answered queries so that new queries can be estimated without reading data.

Packages:

* ``sources``   -- table schemas, text/CSV/Parquet scans and atomic sinks
* ``functions`` -- column expressions: strict parsing, geometry, hashing draws
* ``operators`` -- DataFrame -> DataFrame operators (range join, answers, models)
* ``plans``     -- whole jobs over table folders, with a command-line entry point
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
