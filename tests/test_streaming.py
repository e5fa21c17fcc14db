"""Streaming jobs equal their batch queries whatever the batch split, restarts and re-deliveries."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from alarmscope.operators import envelopes
from alarmscope.plans import landing, records, serving
from alarmscope.sources.tables import RECORD_SCHEMA, UPDATE_SCHEMA
from alarmscope.streaming import ingest, serving as serve_job, typed_table
from tests.compare import diff, duckdb_result


def _set_age(path: str, order: int) -> None:
    """A file stream takes files by modification time, so each gets a time of its own."""
    os.utime(path, (1_700_000_000 + order,) * 2)


def _chunks(table_path: str, out_dir: str, parts: int, order: str, first: int = 0, last: int | None = None):
    """Write a captured table as ``parts`` files in ``order``, keeping files first..last."""
    t = pq.read_table(table_path).sort_by([(order, "ascending")])
    step = -(-t.num_rows // parts)
    written = []
    for i in range(parts)[first:last]:
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        _set_age(path, i)
        written.append(path)
    return written


def test_typed_table_job_keeps_one_row_per_position(spark, data_root):
    tables = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="typed-src-")
    root = tempfile.mkdtemp(prefix="typed-out-")
    _chunks(f"{tables}/metadata_records.parquet", src, 4, "timestamp")
    pq.write_table(pq.read_table(os.path.join(src, "part-0002.parquet")), os.path.join(src, "part-0005.parquet"))
    for _ in range(2):
        stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 2).parquet(src)
        typed_table.start_typed_table(stream, f"{root}/table", f"{root}/ckpt", available_now=True).awaitTermination()
    got = typed_table.read_typed_table(spark, f"{root}/table").toPandas()
    want = records.typed_records(spark, tables).toPandas()
    assert diff(got, want) == ""


def test_landing_watch_loads_each_new_file_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    files = landing.files(spark, tables).orderBy("modified_at", "path").collect()
    folder = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="landing-out-")
    os.makedirs(os.path.join(folder, "archive"))

    def drop(rows):
        for r in rows:
            name = r.path.rsplit("/", 1)[1]
            sub = "archive" if "/archive/" in r.path else ""
            with open(os.path.join(folder, sub, name), "w", encoding="utf-8") as fh:
                fh.write(r.content)

    half = len(files) // 2
    from alarmscope.sources.landing_stream import watch_landing

    for batch in (files[:half], files[half:]):
        drop(batch)
        q = ingest.start_landing_ingest(
            watch_landing(spark, folder, f"{root}/ledger", max_files=30), "file:" + folder,
            ingest.folder_payloads(f"{root}/records"), f"{root}/quarantine", f"{root}/ckpt", available_now=True,
        )
        q.awaitTermination()
    got = spark.read.parquet(f"{root}/records").select(
        F.regexp_extract("path", r"[^/]+$", 0).alias("name"), "position", F.col("value").alias("payload")
    ).toPandas()
    table = landing.files(spark, tables).where(~F.col("path").contains("/archive/"))
    want = envelopes.unwrap(table).select(
        F.regexp_extract("path", r"[^/]+$", 0).alias("name"), "position", "payload"
    ).toPandas()
    assert diff(got, want) == ""


def test_series_refresh_equals_batch_series(spark, data_root):
    tables = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="updates-src-")
    root = tempfile.mkdtemp(prefix="series-out-")
    _chunks(f"{tables}/count_updates.parquet", src, 5, "timestamp")
    # A whole earlier file is delivered again after the rest.
    pq.write_table(pq.read_table(os.path.join(src, "part-0001.parquet")), os.path.join(src, "part-0009-again.parquet"))
    stream = spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    serve_job.start_series_refresh(stream, f"{root}/out", f"{root}/ckpt", available_now=True).awaitTermination()
    got = serve_job.read_series(spark, f"{root}/out").toPandas()
    want = serving.served_series(spark, tables).toPandas()
    assert diff(got, want) == ""
    audit = serve_job.read_audit(spark, f"{root}/out").toPandas()
    assert diff(audit, duckdb_result(tables, serving.UPDATE_AUDIT_SQL)) == ""


def test_series_refresh_survives_empty_batches_and_a_failed_write(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="refresh-out-")
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{tables}/count_updates.parquet")
    parts = [updates.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(3)) == i) for i in range(3)]
    serve_job.refresh_batch(root)(parts[0], 0)
    serve_job.refresh_batch(root)(parts[0].limit(0), 1)
    # Batch 2 stopped after its totals were half written; nothing marks it as finished.
    parts[1].limit(1).write.parquet(f"{root}/totals/batch_id=2")
    assert serve_job.finished_batches(spark, root) == [0]
    restarted = serve_job.refresh_batch(root)
    for batch_id, part in ((2, parts[1]), (3, parts[2]), (4, parts[0]), (5, parts[1])):
        restarted(part, batch_id)
    assert diff(serve_job.read_series(spark, root).toPandas(), serving.served_series(spark, tables).toPandas()) == ""


def test_compaction_leaves_fewer_files_the_same_rows_and_room_for_appends(spark, data_root):
    tables = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="compact-src-")
    root = tempfile.mkdtemp(prefix="compact-out-")
    table = f"{root}/table"

    def append(first, last):
        _chunks(f"{tables}/metadata_records.parquet", src, 6, "timestamp", first, last)
        stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        typed_table.start_typed_table(stream, table, f"{root}/ckpt", available_now=True).awaitTermination()

    append(0, 4)
    stored = typed_table.read_typed_days(spark, table).toPandas()
    before = typed_table.files_per_day(spark, table)
    rewritten = typed_table.compact_typed_table(spark, table)
    after = typed_table.files_per_day(spark, table)
    assert typed_table.NO_DAY in before and rewritten == sorted(day for day, (files, _) in before.items() if files > 1)
    assert all(after[day][0] == 1 for day in before)
    assert diff(typed_table.read_typed_days(spark, table).toPandas(), stored) == ""
    assert typed_table.compact_typed_table(spark, table) == [] and typed_table.replaced_folders(spark, table)
    append(4, None)
    typed_table.compact_typed_table(spark, table)
    assert diff(typed_table.read_typed_table(spark, table).toPandas(), records.typed_records(spark, tables).toPandas()) == ""


def test_watched_folder_takes_files_of_any_name_once_across_restarts(spark, tmp_path):
    from alarmscope.sources.landing_stream import watch_landing

    folder = tmp_path / "incoming"
    (folder / "archive").mkdir(parents=True)
    (folder / "archive" / "old.json").write_text('[{"metadata":"old"}]')

    def run():
        files = watch_landing(spark, str(folder), str(tmp_path / "ledger"))
        ingest.start_landing_ingest(files, "file:" + str(folder), ingest.folder_payloads(str(tmp_path / "records")), str(tmp_path / "bad"),
                                    str(tmp_path / "checkpoint"), available_now=True).awaitTermination()

    for names in (["_a.json", ".b", "c d.json"], [], ["é.json"]):
        for name in names:
            (folder / name).write_text(json.dumps([{"metadata": name}]))
            # Older than all files before it, as after a move.
            os.utime(folder / name, (1_500_000_000,) * 2)
        run()
    found = ingest.read_payloads(spark, str(tmp_path / "records")).collect()
    assert sorted(r.payload for r in found) == sorted(["_a.json", ".b", "c d.json", "é.json"])


def test_subscriptions_start_at_the_earliest_record_and_limit_their_batches():
    from unittest.mock import MagicMock

    from alarmscope.streaming import apps, topics

    options = {}
    reader = MagicMock()
    reader.format.return_value = reader
    reader.option.side_effect = lambda name, value: (options.update({name: value}), reader)[1]
    session = MagicMock(readStream=reader)
    topics.kafka_stream(session, "broker:9092", ["a", "b"], batch_records=500)
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest",
                       "maxOffsetsPerTrigger": 500, "includeHeaders": "true"}
    apps.kafka_stream(session, "broker:9092", ["a"])
    assert options["maxOffsetsPerTrigger"] == topics.BATCH_RECORDS
