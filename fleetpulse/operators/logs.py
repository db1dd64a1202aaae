"""Component log analytics: parse JSON log lines, filter, tail and render details."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import parse_iso_timestamp
from fleetpulse.sources.messages import parse_once, strict_json

RECORD_KEYS = ("ts", "level", "service", "stage", "event")
LEVEL_RANK = {"INFO": 0, "WARNING": 1, "ERROR": 2}
LOG_COLUMNS = ["log_file", "line_no", "ts", "level", "service", "stage", "event", "fields"]
TAIL_COLUMNS = ["seq", "log_file", "line_no", "ts", "level", "service", "stage", "event"]


def parse_logs(lines: DataFrame) -> DataFrame:
    """Structured records from ``(log_file, line_no, line)`` rows.

    A line is kept when, stripped of surrounding white space, it is a JSON object with
    ``ts`` and ``event`` keys and a ``ts`` that parses as ISO-8601. The five record keys
    become columns (kept exactly); every other non-null key goes into ``fields``, strings
    as text and other values as JSON text. Tracebacks, truncated JSON and blank lines are
    dropped without failing the job.
    """
    # A line may repeat a key; like a JSON reader, the last value wins instead of the
    # whole job failing.
    lines.sparkSession.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    stripped = lines.select("log_file", "line_no", text.alias("_text"))
    as_map = F.when(F.col("_text").startswith("{"), strict_json(F.col("_text"), "map<string,string>"))
    parsed = parse_once(stripped, as_map, "_m")
    m = F.col("_m")
    has_keys = F.map_contains_key(m, "ts") & F.map_contains_key(m, "event")
    rec = parsed.filter(m.isNotNull() & has_keys).select(
        "log_file",
        "line_no",
        parse_iso_timestamp(m["ts"]).alias("ts"),
        *[m[k].alias(k) for k in RECORD_KEYS[1:]],
        F.map_filter(m, lambda k, v: ~k.isin(*RECORD_KEYS) & v.isNotNull()).alias("fields"),
    )
    return rec.filter(F.col("ts").isNotNull())


def merge_logs(*logs: DataFrame) -> DataFrame:
    """One timeline from several components' parsed logs; duplicates are kept."""
    present = [lg for lg in logs if lg is not None]
    return reduce(lambda a, b: a.unionByName(b), present)


def _level_rank(level):
    rank = F.lit(0)
    for name, r in LEVEL_RANK.items():
        rank = F.when(level == name, F.lit(r)).otherwise(rank)
    return rank


def filter_logs(
    logs: DataFrame,
    as_of,
    since_minutes: float = 5,
    level: str | None = None,
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
) -> DataFrame:
    """Records at or after ``as_of - since_minutes``, at or above a minimum level.

    Levels rank INFO < WARNING < ERROR; any other or missing level ranks as INFO.
    ``service``, ``stage`` and ``event`` match exactly when given.
    """
    if level is not None and level not in LEVEL_RANK:
        raise ValueError("level must be INFO, WARNING or ERROR")
    at = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    cond = F.col("ts") >= F.lit(at - dt.timedelta(minutes=since_minutes))
    if level is not None:
        cond = cond & (_level_rank(F.col("level")) >= F.lit(LEVEL_RANK[level]))
    for name, value in (("service", service), ("stage", stage), ("event", event)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return logs.filter(cond)


def log_details(logs: DataFrame, width: int = 110) -> DataFrame:
    """Each record's extra fields as one ``key=value`` line, cut to ``width`` with ``...``."""
    if width < 4:
        raise ValueError("width must be at least 4")
    pairs = F.transform(F.map_entries("fields"), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    full = F.array_join(pairs, " ")
    cut = F.when(
        F.length(full) > width, F.concat(F.substring(full, 1, width - 3), F.lit("..."))
    ).otherwise(full)
    return logs.select("log_file", "line_no", "ts", "level", "service", "stage", "event", cut.alias("details"))


def log_tail(logs: DataFrame, n: int = 40) -> DataFrame:
    """The last ``n`` records by ts, file and line, oldest first, numbered 1..n.

    The tail is a distributed top-n, so only ``n`` rows are ever ordered together.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError("n must be an integer >= 1")
    order = ["ts", "log_file", "line_no"]
    last = logs.orderBy(*[F.desc(c) for c in order]).limit(n)
    return last.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
        *TAIL_COLUMNS[1:],
    ).orderBy("seq")
