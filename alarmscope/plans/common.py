"""Where the record plans get typed alarm rows from.

By default every plan parses the raw record topic (one parse per record,
de-duplicated by position). A team running many analytics parses once with
``parse_alarms`` into a day-partitioned typed table and passes its path as
``typed_table``; a plan then reads the typed columns it needs from that table
instead of parsing again (a table lacking a column it needs is passed over). Plans that need the raw payload
text (rejects, copies, arrival volume) always read the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.payload import GROUP_FIELD, incident_id
from alarmscope.operators.records import POSITION, distinct_typed
from alarmscope.sources.tables import read_table

RECORDS = "metadata_records"


def typed_rows(spark: SparkSession, tables_dir: str, columns: list[str],
               extra_fields: tuple[str, ...] = (), typed_table: str | None = None) -> DataFrame:
    """One typed row per (partition, offset) with ``columns`` (plus the position).

    ``columns`` may include ``incident``, derived from the payload's alarm group.
    """
    wanted = list(dict.fromkeys(POSITION + columns))
    if typed_table and not extra_fields:
        table = spark.read.parquet(typed_table)
        if set(wanted) <= set(table.columns):
            return table.select(*wanted)
    if "incident" in columns:
        parsed_cols = [c for c in columns if c != "incident"] + [GROUP_FIELD]
        rows = distinct_typed(read_table(spark, tables_dir, RECORDS), parsed_cols, extra_fields + (GROUP_FIELD,))
        return rows.select(*[incident_id(F.col(GROUP_FIELD)).alias(c) if c == "incident" else c for c in wanted])
    return distinct_typed(read_table(spark, tables_dir, RECORDS), columns, extra_fields)
