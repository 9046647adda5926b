"""Fleet EV charging analytics on Spark.

Turns vehicle telemetry, charging sessions, drives, calendars, electricity price
feeds, grid tariffs and solar forecasts into a 15-minute timeline per vehicle,
solves every vehicle's cheapest feasible charging schedule in parallel, and
produces cost and energy reports, setpoints and alerts, in batch and streaming.
"""

__all__ = ["config", "session"]
