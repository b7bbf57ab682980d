"""hourglass: sensor-telemetry analytics on Spark.

Decodes broker messages carrying JSON sensor readings, computes event-time
window statistics per sensor series, maintains a partitioned statistics table
with replacing or accumulating upserts, turns out-of-band readings into alerts,
counts words in landed text, generates stand-in readings and shapes polled
cluster status documents.  Every operator is a DataFrame -> DataFrame function
so the same code serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
