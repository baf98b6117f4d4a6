"""rally: Spark-native analytics for competition graphs and rental-price modelling.

Sub-packages:

* ``sources``   - raw table schemas and readers (batch and streaming).
* ``functions`` - column expressions: lenient parsing, caps, patterns, hashing.
* ``operators`` - reusable DataFrame operators: relational helpers, exact
  quantiles, property graphs, PageRank and connected components.
* ``plans``     - the analyses, written as DataFrame -> DataFrame functions.
* ``streaming`` - Structured Streaming jobs over arriving match files.
* ``jobs``      - one entry point per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
