"""Spark-native anomaly detection for large tables and event logs.

The package is a set of ``DataFrame -> DataFrame`` operators:

* ``sources``   -- readers for raw text logs, CSV, JDBC tables and saved extracts;
* ``functions`` -- column expressions (timestamp parsing, text clean-up, derived features);
* ``operators`` -- missing-value handling, profiling, quantiles, outlier rules,
  exponentially weighted Bollinger bands and grid-based DBSCAN;
* ``plans``     -- end-to-end jobs over page-view logs, web access logs,
  property records, grocery customers and lemonade stand sales;
* ``streaming`` -- the same cleaning and counting jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
