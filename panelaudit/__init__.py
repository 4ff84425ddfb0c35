"""Spark-native validation of monthly account-level credit panels.

A panel is a table with one row per account (``eid``) and reported month
(``rpt_mth``).  The library loads a delivered panel onto canonical column names,
profiles missing and out-of-range values, tests default, closure, term and limit
fields for consistency, tracks attrition and censoring, measures how well scores
rank default risk and computes discounted post-default recoveries.  Every check
is a plain ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
