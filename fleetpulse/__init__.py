"""fleetpulse: fleet telemetry, utilization and profitability analytics on Spark.

The package is organised by role:

* ``functions``  - Column expressions (zones, time of day, fingerprints, exact money).
* ``sources``    - reading broker messages and stored tables, and writing sinks
                   (keyed upserts into date-partitioned tables, CSV reports).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, fleet state,
                   windows, profitability, reports, alerts, logs, requests).
* ``plans``      - runnable batch jobs that read a tables folder and compose operators.
* ``streaming``  - Structured Streaming jobs over the telemetry and expense topics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
