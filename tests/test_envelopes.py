"""Envelope files: whole-file validity, payload order and folder rules."""

from __future__ import annotations

from alarmscope.operators import envelopes

LANDING = "/data/alarms/incoming"
# (content, payloads if valid, else None)
FILES = [
    ('[{"metadata":"a"},{"metadata":"b"}]', ["a", "b"]),
    ("[]", []),
    (" [ ] \n", []),
    ('[{"metadata":""}]', [""]),
    ('[{"metadata":"a"},{"metadata":"b","x":1}]', None),
    ('[{"metadata":"a"},{}]', None),
    ('[{"metadata":"a"},{"metadata":null}]', None),
    ('[{"metadata":{"a":1}}]', None),
    ('[{"metadata":["x"]}]', None),
    ('{"metadata":"a"}', None),
    ("[{'metadata':'a'}]", None),
    ('[{"metadata":"a"},{"meta', None),
    ('[{"metadata":"a"},null]', None),
    ('[{"metadata":"a"}] trailing', None),
    ('[{"metadata":"a"}],"z":1', None),
    ('[{"metadata":"a"}],[{"end":1}]', None),
    ('[{"metadata":"a"}],[{"end":1}]]', None),
    ('[{"metadata":"a"}]]', None),
    ('["a"]', None),
    ("", None),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, "path STRING, content STRING")


def test_validity_and_payload_order(spark):
    rows = [(f"{LANDING}/f{i:02d}.json", c) for i, (c, _) in enumerate(FILES)]
    df = _files(spark, rows)
    judged = {r.path: r for r in envelopes.validate(df, LANDING).collect()}
    payloads = {}
    for r in envelopes.unwrap(df).collect():
        payloads.setdefault(r.path, []).append((r.position, r.payload))
    for i, (content, want) in enumerate(FILES):
        path = f"{LANDING}/f{i:02d}.json"
        assert judged[path].valid == (want is not None), content
        if want is None:
            assert judged[path].reason and judged[path].elements is None
            assert path not in payloads
        else:
            assert judged[path].reason is None and judged[path].elements == len(want)
            assert [p for _, p in sorted(payloads.get(path, []))] == want


def test_only_files_directly_in_the_landing_folder_are_loaded(spark):
    good = '[{"metadata":"x"}]'
    paths = [f"{LANDING}/plain.json", f"{LANDING}/noext", f"{LANDING}/_under.json", f"{LANDING}/.hidden.json.part",
             f"{LANDING}/sub/a.json", f"{LANDING}/k=1/b.json", f"{LANDING}x/c.json", "/elsewhere/d.json"]
    df = _files(spark, [(p, good) for p in paths])
    loaded = {r.path: r.loaded for r in envelopes.validate(df, LANDING).collect()}
    assert [loaded[p] for p in paths] == [True, True, True, True, False, False, False, False]


def test_backfill_reads_a_real_folder_and_ignores_subfolders(spark, tmp_path):
    from alarmscope.streaming import ingest

    landing = tmp_path / "incoming"
    (landing / "archive").mkdir(parents=True)
    (landing / "day=20250302").mkdir()
    (landing / "a.json").write_text('[{"metadata":"p1"},{"metadata":"p2"}]')
    (landing / "_under.json").write_text('[{"metadata":"p0"}]')
    (landing / ".hidden").write_text('[{"metadata":"p5"}')
    (landing / "noext").write_text('[{"metadata":"p3"}]')
    (landing / "bad.json").write_text('[{"metadata":"p4"},{"metadata":null}]')
    (landing / "archive" / "old.json").write_text('[{"metadata":"x"}]')
    (landing / "day=20250302" / "part.json").write_text('[{"metadata":"y"}]')
    out = tmp_path / "out"
    ingest.backfill_landing(spark, str(landing), ingest.folder_payloads(str(out / "records")), str(out / "quarantine"))
    got = sorted((r.path.rsplit("/", 1)[1], r.position, r.value)
                 for r in spark.read.parquet(str(out / "records")).collect())
    assert got == [("_under.json", 0, "p0"), ("a.json", 0, "p1"), ("a.json", 1, "p2"), ("noext", 0, "p3")]
    bad = [r.path.rsplit("/", 1)[1] for r in spark.read.parquet(str(out / "quarantine")).collect()]
    assert sorted(bad) == [".hidden", "bad.json"]
