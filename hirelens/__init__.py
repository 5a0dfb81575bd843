"""hirelens: recruitment analytics on Spark.

Reads candidate, work-history, education and application tables, checks and
cleans them, derives career profiles, and builds hiring reports.  Every
operator is a DataFrame-to-DataFrame function built from Spark's own
functions, so Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["schemas"]
