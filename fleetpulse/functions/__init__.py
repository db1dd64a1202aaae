"""Column expressions used across the operators. All are native Spark expressions."""

from fleetpulse.functions.columns import (
    STATUSES,
    TIMES_OF_DAY,
    ZONES,
    assign_time_of_day,
    assign_zone,
    event_fingerprint,
    exact_money,
    json_text,
    labels_json,
    parse_iso_timestamp,
    seconds_between,
)

__all__ = [
    "STATUSES",
    "TIMES_OF_DAY",
    "ZONES",
    "assign_time_of_day",
    "assign_zone",
    "event_fingerprint",
    "exact_money",
    "json_text",
    "labels_json",
    "parse_iso_timestamp",
    "seconds_between",
]
