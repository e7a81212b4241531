"""Per-event operators: field extraction, event time and the event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.functions.fields import with_event_fields
from rulestream.functions.timefmt import event_time_of
from rulestream.operators.scans import prefix_max
from rulestream.sources.topics import ARRIVAL_ORDER, RECORD_KEY

TIMESTAMP_KEY = "@timestamp"
# Output column -> event key read by extract_fields.
EXTRACTED_FIELDS = {
    "ts_text": "@timestamp",
    "customer": "customer",
    "hostname": "hostname",
    "destination_ip": "destinationIp",
    "user": "user",
    "action": "action",
    "bytes_out": "bytesOut",
    "severity": "severity",
    "geo_country": "geo.country",
}
WATERMARK_DELAY_SECONDS = 10


def extract_fields(events: DataFrame, fields: dict[str, str] = EXTRACTED_FIELDS) -> DataFrame:
    """One row per record: whether it is a JSON object, and the text of chosen keys."""
    df, ev = with_event_fields(events.select(*RECORD_KEY, "content"), fields.values())
    out = df.select(
        *RECORD_KEY,
        ev.parsed.alias("parsed"),
        *[ev(key).alias(name) for name, key in fields.items()],
    )
    return ev.distinct(out)


def with_event_time(events: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``event_time`` and ``fallback``, one row per distinct record.

    The event time is the instant of ``@timestamp``, or the arrival clock when
    that field is unusable.
    """
    df, ev = with_event_fields(events, [TIMESTAMP_KEY], col_name="_ts_fields")
    event_time, fallback = event_time_of(ev(TIMESTAMP_KEY), F.col("broker_time"))
    return ev.distinct(df.select(*keep, event_time.alias("event_time"), fallback.alias("fallback")))


def event_time(events: DataFrame) -> DataFrame:
    """One row per record with its event time and whether the arrival clock stood in."""
    return with_event_time(events.select(*RECORD_KEY, "broker_time", "content"), RECORD_KEY)


def event_watermark(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                    num_ranges: int | None = None) -> DataFrame:
    """Watermark and lateness of each record, with the topic read as one stream.

    The stream runs in arrival order (broker_time, partition_id,
    record_offset).  A record's watermark is the greatest event time of all
    records before it, less the delay; the record is late when its own event
    time is at or before that.  Late records are only marked, never dropped.
    """
    narrow = with_event_time(events.select(*RECORD_KEY, "broker_time", "content"), RECORD_KEY + ["broker_time"])
    return watermark_of(narrow, delay_seconds, num_ranges=num_ranges)


def watermark_of(records: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, earlier_max=None,
                 num_ranges: int | None = None) -> DataFrame:
    """Watermark and ``late`` flag for distinct records with broker_time and event_time.

    ``earlier_max`` is the greatest event time of records before all of
    these (from earlier micro-batches), or None.  The running maximum is a
    distributed prefix scan: past one range, records are range-partitioned on
    the arrival order (balanced by sampling, so a burst of arrivals cannot
    overload one task), each range takes its own running maximum, and a small
    table of per-range maxima supplies what came before.
    """
    scanned = prefix_max(records, "event_time", ARRIVAL_ORDER, out="_newest", num_ranges=num_ranges)
    newest = F.col("_newest")
    if earlier_max is not None:
        newest = F.greatest(newest, F.lit(earlier_max).cast("timestamp"))
    wm = newest - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return scanned.select(
        *RECORD_KEY,
        "event_time",
        wm.alias("watermark"),
        F.coalesce(F.col("event_time") <= wm, F.lit(False)).alias("late"),
    )


# Reference SQL (DuckDB dialect) for event_time: DuckDB's JSON functions decode
# strings and keep the first of two equal keys, as the engine's field texts do.
EVENT_TIME_SQL = r"""
WITH r AS (SELECT DISTINCT partition_id, record_offset, broker_time, content FROM event_log),
t AS (
    SELECT partition_id, record_offset, broker_time,
           CASE WHEN CASE WHEN json_valid(content) THEN json_type(content::JSON) END = 'OBJECT'
                THEN json_extract_string(content, '$."@timestamp"') END AS ts_text
    FROM r),
p AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z')
              THEN try_strptime(substr(ts_text, 1, 19) || '.' || rpad(coalesce(regexp_extract(ts_text, '[.]([0-9]{1,3})', 1), ''), 3, '0'),
                                '%Y-%m-%dT%H:%M:%S.%g') END AS parsed_ts
    FROM t)
SELECT partition_id, record_offset,
       coalesce(timezone('UTC', parsed_ts), date_trunc('millisecond', broker_time)) AS event_time,
       parsed_ts IS NULL AS fallback
FROM p
"""
