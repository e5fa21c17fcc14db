"""Typed alarm records.

``typed_alarms`` turns raw records (any DataFrame with a ``value`` payload
column) into one typed row each. ``distinct_records`` keeps one row per topic
position: captured topics may deliver a record twice at the same (partition,
offset), and such copies must count once. Deduplicate *after* parsing and
projecting so the shuffle carries a few narrow columns instead of payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.functions.payload import READ_FIELDS, as_written, payload_fields, payload_json, payload_ok
from alarmscope.functions.times import hour12_label, hour24_label, with_event_time

TYPED_COLUMNS = ["parsed", "node", "alarm", "event_time", "utc_time", "hour24", "hour12"]
POSITION = ["partition", "offset"]


def typed_alarms(records: DataFrame, keep: list[str] | None = None,
                 extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` once per row and add the typed alarm columns.

    ``keep`` lists input columns carried through (default: every input column
    except ``value`` and ``key``); ``extra_fields`` are further payload fields
    returned as text under their wire names.
    """
    if keep is None:
        keep = [c for c in records.columns if c not in ("value", "key")]
    # Parse once and judge the payload once, in code-generated projections; then
    # split the fields in a generator, which only copies columns. Filters on the
    # fields cannot be pushed below the generator, so the optimizer never copies
    # the JSON parse into them.
    staged = records.select(*keep, *({"value"} - {*keep}), payload_json(F.col("value"), extra_fields).alias("_j"))
    value = "value" if "value" in keep else "_value"
    staged = staged.withColumnRenamed("value", value) if value != "value" else staged
    checked = staged.select(*keep, *({value} - {*keep}), "_j", payload_ok(F.col("_j")).alias("_ok"))
    fields = payload_fields(F.col("_j"), F.col("_ok"), F.col(value), extra_fields)
    parsed = as_written(checked.select(*keep, F.inline(F.array(fields))))
    out = with_event_time(parsed, "event_time", "utc_time")
    return out.select(
        *keep, "parsed", "node", "alarm", "event_time", "utc_time",
        hour24_label(F.col("utc_time")).alias("hour24"),
        hour12_label(F.col("utc_time")).alias("hour12"),
        *[F.col(f) for f in extra_fields if f not in READ_FIELDS],
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position.

    Copies at one (partition, offset) are identical, so when ``df`` holds the
    position columns, a distinct over all its columns keeps exactly one row
    per position. It plans as a hash aggregate on the narrow projection, with
    map-side combining of copies, instead of a sort-based ``first()``.
    """
    return df.distinct()


def distinct_typed(records: DataFrame, columns: list[str],
                   extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Typed alarms restricted to ``columns``, one row per (partition, offset)."""
    keep = [c for c in records.columns if c not in ("value", "key")]
    typed = typed_alarms(records, keep=keep, extra_fields=extra_fields)
    wanted = list(dict.fromkeys(POSITION + columns))
    return distinct_records(typed.select(*wanted))
