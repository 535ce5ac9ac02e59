"""cobuy: market-basket association rules on Spark.

The library turns a retailer's raw sales tables into ranked
"customers who bought X also bought Y" rules.  Every step is a
DataFrame -> DataFrame function, so the work is planned by Catalyst and
runs wherever the SparkSession runs.

Subpackages:

* ``sources``   read the source tables (Parquet, JDBC, CSV) with declared schemas.
* ``functions`` column expressions shared by the operators.
* ``operators`` the relational steps: sale lines, baskets, itemsets, rules.
* ``plans``     whole jobs composed from the operators (weekly refresh and variants).
* ``sinks``     publishing the rules table (versioned folders, JDBC).
* ``streaming`` Structured Streaming forms of the jobs.
"""

from cobuy.params import RuleParams

__all__ = ["RuleParams"]
