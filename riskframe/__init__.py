"""riskframe: credit-risk analytics on Spark.

Loads and validates borrower tables, fills missing values, rebalances rare
outcomes, trains and compares a logistic regression and a random forest of
financial distress, scores applications in batches or as a stream, and keeps
a queryable log of reviewers' decisions, all with DataFrames, Spark ML and
Structured Streaming.
"""

__version__ = "0.1.0"
