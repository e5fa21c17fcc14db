"""The batch command line: every query is listed, takes (spark, tables_dir), and writes Parquet."""

from __future__ import annotations

import inspect

import pyarrow.parquet as pq

from alarmscope.__main__ import BATCH_QUERIES, main


def test_every_batch_query_takes_a_session_and_a_folder():
    for name, fn in BATCH_QUERIES.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert fn.__doc__, name


def test_list_names_every_query(capsys):
    main(["--list"])
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(BATCH_QUERIES)


def test_a_query_writes_its_result(spark, data_root, tmp_path):
    out = tmp_path / "counts"
    main(["alarm_counts", "--tables", f"{data_root}/sf0.001", "--out", str(out)])
    table = pq.read_table(str(out))
    assert table.column_names == ["key", "cnt"] and table.num_rows > 0
