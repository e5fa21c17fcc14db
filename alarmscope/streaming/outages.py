"""Streaming job that keeps a table of outages current, late records included.

The job stores each different event (object, alarm, time, raise or clear) once, so resent
copies and repeated records change nothing. After each batch it works out the outages
anew for the buckets that its events fall into: a late clear may split an outage there, and
a late raise may begin one earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmscope.operators.outages import KEY, alarm_events, outages
from alarmscope.operators.records import POSITION
from alarmscope.sources.tables import spread
from alarmscope.streaming.keyed_table import KeyedTable

# Files of a bucket of events; an object with very many alarms is spread over them.
EVENT_FILES = 4


def outage_table(root: str) -> KeyedTable:
    """The outages, one row each; ``cleared_utc`` is null while one lasts."""
    schema = "managed_object STRING, alarm STRING, raised_utc TIMESTAMP_NTZ, cleared_utc TIMESTAMP_NTZ"
    return KeyedTable(f"{root}/outages", schema, [*KEY, "raised_utc"], {"cleared_utc": F.max}, place=KEY)


def start_outages(records: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the job over a stream of raw records; its tables lie in ``root``."""
    schema = "managed_object STRING, alarm STRING, utc_time TIMESTAMP_NTZ, raised BOOLEAN, cleared BOOLEAN"
    events = KeyedTable(f"{root}/events", schema, [*KEY, "utc_time"], {"raised": F.max, "cleared": F.max}, place=KEY, files=EVENT_FILES)
    table = outage_table(root)

    def run(batch: DataFrame, batch_id: int) -> None:
        changed = events.update(alarm_events(spread(batch, POSITION)), batch_id)
        buckets = events.touched(changed)
        table.replace(outages(events.bucket_rows(batch.sparkSession, buckets)), buckets, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outages(spark: SparkSession, root: str) -> DataFrame:
    """The outages as of the newest finished batch: (managed_object, alarm, raised_utc, cleared_utc)."""
    return outage_table(root).read(spark)
