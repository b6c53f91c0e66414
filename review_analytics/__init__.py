"""Spark analytics for business listings, their reviews and a friendship graph.

Every analysis is a function that takes typed DataFrames and returns a lazy
DataFrame built from Spark's own operators, so one code path serves a laptop
and a cluster.  See README.md for the list of jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
