"""tripyard: ride-hail trip records on Spark.

Lands monthly trip files into a partitioned raw zone, cleans and labels them
(dates, provider name, month label, missing values), publishes them as
partitioned datasets and catalog tables that can be rebuilt one month at a
time, and reports provider market share and monthly trip volume with a
drill-down by provider.  Every step is a DataFrame function over built-in
Spark expressions, so Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
