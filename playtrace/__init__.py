"""playtrace: per-session analytics for game event logs, on Spark.

Turns raw click logs of a quiz game into per-session behaviour features,
audits the log's quality, and trains and evaluates one classifier per quiz
question, all as Spark DataFrame and ``pyspark.ml`` jobs.
"""

__version__ = "0.1.0"
