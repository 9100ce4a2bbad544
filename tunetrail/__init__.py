"""tunetrail: listening-history analytics on Spark.

Daily batch jobs over a music play log (ingestion from a friend graph,
charts, genre reports, listening sessions) and the analytics built on the
same tables, written as DataFrame operators.
"""

__version__ = "0.1.0"
