"""Column builders for the fleet domain.

Every function returns a native ``Column`` so that it stays inside whole-stage code
generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Vehicle states in their normal cycle order.
STATUSES = ("idle", "enroute", "on_trip")

# The four city quadrants, named after the compass corner they cover.
ZONES = ("Colombo_Northeast", "Colombo_Northwest", "Colombo_Southeast", "Colombo_Southwest")

# Time-of-day buckets by UTC hour: [6,10) morning peak, [10,16) midday,
# [16,20) evening peak, anything else night.
TIMES_OF_DAY = ("morning_peak", "midday", "evening_peak", "night")

# City centre that splits the service area into quadrants.
CITY_CENTRE = (6.9271, 79.8612)
ZONE_PREFIX = "Colombo_"

_ISO_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\s*$"

# Money is stored as double; sums and comparisons run on this decimal type so that
# totals are exact on the two-decimal values the producers send.
# An amount of 1e22 or more fails the job; no row is left out of a total.
MONEY = DecimalType(28, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_zone(
    lat: Column | str,
    lon: Column | str,
    centre: tuple[float, float] = CITY_CENTRE,
    prefix: str = ZONE_PREFIX,
) -> Column:
    """Quadrant around ``centre``; a point on a boundary counts as north / east."""
    lat, lon = _col(lat), _col(lon)
    north_south = F.when(lat >= F.lit(centre[0]), F.lit("North")).otherwise(F.lit("South"))
    east_west = F.when(lon >= F.lit(centre[1]), F.lit("east")).otherwise(F.lit("west"))
    return F.concat(F.lit(prefix), north_south, east_west)


def assign_time_of_day(ts: Column | str) -> Column:
    """Time-of-day bucket from the UTC hour of ``ts`` (the session runs in UTC)."""
    h = F.hour(_col(ts))
    return (
        F.when((h >= 6) & (h < 10), F.lit("morning_peak"))
        .when((h >= 10) & (h < 16), F.lit("midday"))
        .when((h >= 16) & (h < 20), F.lit("evening_peak"))
        .otherwise(F.lit("night"))
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text (``Z``, ``+05:30`` or no offset, optional fraction) to a UTC timestamp.

    Text without a full date and time, or that does not parse, gives null instead of
    failing the job under ANSI mode.
    """
    text = _col(text)
    return F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(text))


def event_fingerprint(
    vehicle_id: Column | str,
    raw_timestamp: Column | str,
    trip_id: Column | str,
    status: Column | str,
) -> Column:
    """Lower-case hex SHA-256 of ``vehicle|timestamp text|trip or empty|status``.

    The raw timestamp text is hashed, so two spellings of one instant give two ids.
    """
    return F.sha2(
        F.concat_ws(
            "|",
            _col(vehicle_id),
            _col(raw_timestamp),
            F.coalesce(_col(trip_id), F.lit("")),
            _col(status),
        ),
        256,
    )


def exact_money(c: Column | str) -> Column:
    """A money double as an exact decimal, for sums that must not drift."""
    return _col(c).cast(MONEY)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, keeping the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def json_text(c: Column | str) -> Column:
    """A string as a JSON string literal (quoted and escaped); null gives ``null``."""
    return _quoted(_col(c))


def labels_json(labels: Column | str) -> Column:
    """A ``map<string,string>`` as JSON object text with sorted keys, ``{}`` when empty.

    The layout is ``{"a": "x", "b": "y"}``: a space after each colon and comma.
    """
    m = _col(labels)
    entries = F.array_sort(F.map_entries(F.coalesce(m, F.create_map().cast("map<string,string>"))))
    parts = F.transform(
        entries,
        lambda e: F.concat(_quoted(e["key"]), F.lit(": "), _quoted(e["value"])),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def _quoted(c: Column) -> Column:
    """JSON string literal with every non-ASCII character escaped as ``\\uXXXX``.

    This is the common JSON writer default, so label texts compare equal to those of
    other producers of the same series.
    """
    raw = F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)
    escaped = F.array_join(
        F.transform(
            F.split(raw, ""),
            lambda ch: F.when(
                F.ascii(ch) > 127, F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(F.ascii(ch)), 4, "0")))
            ).otherwise(ch),
        ),
        "",
    )
    return F.when(raw.rlike("[^\\x00-\\x7F]"), escaped).otherwise(raw)
