"""Card-member churn analytics on Spark.

The package turns four tables -- customers, churn labels, a raw monthly
activity feed and support tickets -- into behavioural analyses, a
per-customer feature table, class-balanced churn models and action tiers.
Every step is a DataFrame or MLlib job that runs distributed.

Layout:
    sources    declared schemas, feed validation, the current-activity merge, sinks
    functions  column expressions: exact rounding, text cleanup, dates, split hash
    operators  DataFrame -> DataFrame building blocks
    plans      jobs of (spark, data_dir) that read the tables and run operators
    streaming  Structured Streaming versions of the maintained tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
