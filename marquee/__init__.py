"""marquee: ratings analytics and recommendations as Spark DataFrame jobs.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one lazy plan from the Parquet scan to the sink. ``marquee.plans.jobs``
wires the operators to stored tables: each job takes a SparkSession and the
folder that holds the raw tables, and returns the result DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
