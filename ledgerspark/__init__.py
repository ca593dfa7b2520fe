"""ledgerspark: a Spark-native pipeline for paged financial-statement feeds.

Raw API pages are landed into Bronze tables with lineage, cleaned into typed
and deduplicated Silver tables, checked by a quality gate and modelled into a
fiscal-period dimension and monthly fact tables (Gold).  Every step is a
DataFrame transformation that runs on a Spark cluster.
"""

__version__ = "0.1.0"
