"""Fixed schemas of the broker messages and the stored tables.

Nothing is inferred: messages are decoded against these schemas, and a field that is
missing or of the wrong type decodes as null.
"""

from __future__ import annotations

# JSON body of one telemetry message.
RAW_TELEMETRY = (
    "trip_id string, driver_id string, vehicle_id string, lat double, lon double, "
    "speed double, status string, fare double, timestamp string"
)

# JSON body of one daily expense message.
RAW_EXPENSE = (
    "expense_id string, vehicle_id string, fuel_cost double, maintenance_cost double, "
    "distance_covered double, service_flag string, expense_date string, generated_at string"
)

# Broker envelope of a topic as landed in the message tables.
MESSAGES = (
    "kafka_partition int, msg_offset bigint, msg_key binary, msg_value binary, broker_ts timestamp"
)

CLEAN_EVENT_COLUMNS = [
    "event_id",
    "trip_id",
    "driver_id",
    "vehicle_id",
    "latitude",
    "longitude",
    "speed",
    "status",
    "fare",
    "zone",
    "time_of_day",
    "event_timestamp",
]

EXPENSE_COLUMNS = [
    "expense_id",
    "vehicle_id",
    "fuel_cost",
    "maintenance_cost",
    "distance_covered",
    "service_flag",
    "expense_date",
    "generated_at",
]

# The stored event table, partitioned by event_date, and the expense table.
EVENT_TABLE = (
    "event_id string, trip_id string, driver_id string, vehicle_id string, latitude double, longitude double, "
    "speed double, status string, fare double, zone string, time_of_day string, event_timestamp timestamp, "
    "processed_at timestamp, event_date date"
)
EXPENSE_TABLE = (
    "expense_id string, vehicle_id string, fuel_cost double, maintenance_cost double, distance_covered double, "
    "service_flag string, generated_at timestamp, expense_date date"
)

PROFIT_COLUMNS = [
    "vehicle_id",
    "report_date",
    "earnings",
    "fuel_cost",
    "maintenance_cost",
    "operating_cost",
    "profit",
    "profit_margin",
    "distance_covered",
    "service_flag",
    "profitability_status",
]

PROFIT_TABLE_COLUMNS = PROFIT_COLUMNS + ["calculated_at"]

PROFIT_TABLE = (
    "vehicle_id string, report_date date, earnings double, fuel_cost double, maintenance_cost double, "
    "operating_cost double, profit double, profit_margin double, distance_covered double, service_flag string, "
    "profitability_status string, calculated_at timestamp"
)

METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "zone",
    "time_of_day",
    "active_vehicles",
    "idle_vehicles",
    "enroute_vehicles",
    "on_trip_vehicles",
    "trips",
    "earnings",
]

METRIC_TABLE = (
    "window_start timestamp, window_end timestamp, zone string, time_of_day string, active_vehicles bigint, "
    "idle_vehicles bigint, enroute_vehicles bigint, on_trip_vehicles bigint, trips bigint, earnings double"
)

METRIC_KEY = ["window_start", "window_end", "zone", "time_of_day"]
