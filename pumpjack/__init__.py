"""pumpjack: a Spark-native telemetry warehouse for rod-pumped oil wells.

Raw controller tags become typed readings; readings are checked against data-quality
rules, rolled up by hour, day and month, reduced to the latest state of every well,
turned into production, energy and reliability KPIs, graded with traffic lights, joined
with results of external models, and served as dashboard and alert tables, in batch
and with Structured Streaming.

Every operator is a function from DataFrames to DataFrames.  ``pumpjack.plans`` holds
the runnable jobs that read the raw tables from a folder and return a result.
"""

__version__ = "0.1.0"
