"""pagetally: clickstream analytics on Spark.

Lands raw JSON and positional event logs, counts page views and exact unique
visitors per page and click slot in tumbling windows, ranks pages per window,
runs SQL reports declared as data, intercepts chat messages against a keyword
that changes over time, and publishes per-user features that expire.

Every operator is a DataFrame -> DataFrame function that works on batch and,
where noted, streaming DataFrames. ``pagetally.plans`` wires the operators to
tables in a folder; ``pagetally.streaming`` holds the long-running jobs.
"""

__version__ = "0.1.0"
