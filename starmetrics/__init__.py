"""Star-schema warehousing and a declarative metrics layer on Apache Spark.

The package turns normalized order-management sources into a star schema
(a generated calendar, flattened entity dimensions with reproducible surrogate
keys, and an exact-decimal order-line fact), audits its keys, and evaluates
declared measures by any dimensions through a metric view.  Every operator is
composed from the public DataFrame API so that Spark plans, shuffles and runs
it at cluster scale.

Subpackages:

* ``sources``   - declared source schemas, typed reads, catalog tables and writes
* ``functions`` - column expressions: line amounts, calendar parts, formats
* ``operators`` - reusable relational operators: surrogate keys, lookups, audits
* ``plans``     - the warehouse build, load checks, star reports and metric views
* ``streaming`` - continuous fact loading and streaming daily revenue
"""

__version__ = "0.1.0"
