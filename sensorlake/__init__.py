"""sensorlake: smart-building telemetry on Spark.

Readings from temperature, energy, water and motion sensors arrive as JSON
messages. sensorlake parses them, rolls every sensor up per site and UTC day,
turns the cumulative meters into daily consumption, works out how much energy
and water the sub-meters do not account for, files late readings, keeps every
result as named time series in a Parquet series store and answers dashboard
queries from that store. Batch jobs and Structured Streaming jobs share the
same DataFrame functions.
"""

__all__ = ["registry", "session"]
