"""tributary: keyed event logs turned into continuously updated tables, on Spark.

The library reads raw dumps of message topics (key, value, partition, offset,
timestamp), decodes JSON and Avro values, and maintains the tables built from
them: running balances, latest-value tables with deletes, counts that retract
when a key changes group, joins of two changing tables, and tumbling and
hopping windows with late-data handling. Every job is a plain DataFrame
function, so the same logic runs in batch over a stored log and, where noted,
as a Structured Streaming query that survives restarts.
"""

__version__ = "0.1.0"
