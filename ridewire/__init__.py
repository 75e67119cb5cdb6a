"""ridewire: ride telemetry analytics on Spark.

Validates and parses JSON position messages from a ride topic, counts
activity on a 0.005-degree grid, totals metered revenue over sliding
arrival-time and event-time windows, and tracks each ride as a session
with its pickup location, duration and expiry.  Every job is a
DataFrame-to-DataFrame function that runs the same on stored tables and,
where it makes sense, on Structured Streaming inputs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
