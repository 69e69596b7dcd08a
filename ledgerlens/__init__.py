"""ledgerlens: sales analytics on Apache Spark.

Reports over a delimited sales file, a sales document collection, a customer
document collection, a transaction event stream and a measurement table, built
as DataFrame plans so that Catalyst prunes, pushes down and plans the shuffles.

Layout:

* ``sources``   - readers and writers (tables, delimited files, document
  collections, stored reports).
* ``functions`` - column expressions: strict text parsing, money arithmetic.
* ``operators`` - reusable DataFrame operators (cleaning, de-duplication,
  copy detection, skew-safe pairs, shares, distinct top-n).
* ``plans``     - the reports, each a pure function from DataFrames to a
  DataFrame.
* ``jobs``      - multi-output batch jobs that store reports and tables.
* ``streaming`` - Structured Streaming jobs over the transaction stream.
* ``queries``   - one entry point per report taking ``(spark, tables_dir)``.
"""

__version__ = "0.3.0"
