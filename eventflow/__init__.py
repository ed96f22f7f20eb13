"""eventflow: user-event analytics on Spark.

Events are checked against a declared contract, published as keyed JSON
messages, ingested from a topic into a versioned table, and reported on
(KPIs, timelines, histograms, latest events). Every job is a DataFrame or
Structured Streaming plan; see the README for the list of jobs.
"""

__version__ = "0.1.0"
