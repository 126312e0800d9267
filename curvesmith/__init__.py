"""curvesmith: build interest-rate, credit, FX, inflation and volatility curves from quote tables.

Every operator is a plain function over Spark DataFrames. Curves are keyed by columns
(``by``), so one plan fits all curves of a table at once; nothing is collected to the driver.

Subpackages:

* ``functions`` - column expressions (tenor labels, day counts, ratings, option axes).
* ``operators`` - DataFrame operators (knots, interpolation, smoothing, calendars,
  quality checks, profiles, pivots, joins, monitoring).
* ``plans`` - curve builders and the end-to-end jobs that read the quote tables.
* ``sources`` - declared-schema readers and the table sinks.
* ``streaming`` - incremental refresh from a quote feed.
"""

__version__ = "0.1.0"
