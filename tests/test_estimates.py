"""Sketch-based and graph queries against exact answers computed independently in SQL and Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from alarmscope.plans import analytics
from alarmscope.plans.counting import TYPED_ALARMS_SQL
from tests.compare import duckdb_result

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_distinct_node_estimates_within_five_percent(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = duckdb_result(d, TYPED_ALARMS_SQL + """
        SELECT alarm, count(DISTINCT node) AS n FROM typed_alarms
        WHERE node IS NOT NULL AND alarm IS NOT NULL GROUP BY alarm""")
    want = dict(zip(exact.alarm, exact.n))
    got = {r.alarm: r.est_nodes for r in analytics.approx_distinct_nodes_per_type(spark, d).collect()}
    assert got.keys() == want.keys()
    for alarm, n in want.items():
        assert abs(got[alarm] - n) <= 0.05 * n, alarm


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_heavy_hitters_cover_every_one_percent_node(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = duckdb_result(d, TYPED_ALARMS_SQL + """
        SELECT node, count(*) AS n FROM typed_alarms WHERE node IS NOT NULL AND alarm IS NOT NULL GROUP BY node""")
    counts = dict(zip(exact.node, exact.n))
    total = sum(counts.values())
    got = {r.node: r.est_cnt for r in analytics.heavy_hitter_nodes(spark, d).collect()}
    for node, n in counts.items():
        if n >= 0.01 * total:
            assert node in got and abs(got[node] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert node not in got


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_lateness_quantiles_within_the_rank_band(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    late = duckdb_result(d, TYPED_ALARMS_SQL + """
        SELECT (epoch_us(arrival) - epoch_us(utc_time)) / 1e6 AS s FROM typed_alarms WHERE utc_time IS NOT NULL""")
    values = sorted(late.s)
    n = len(values)
    for r in analytics.approx_lateness_quantiles(spark, d).collect():
        rank = sum(1 for v in values if v <= r.lateness_seconds + 1e-9)
        assert (r.q - 0.01) * n <= rank <= (r.q + 0.01) * n, r.q


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_incident_groups_match_union_find(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    sql = TYPED_ALARMS_SQL.replace(
        "CASE WHEN parsed THEN json_extract_string(value, '$.alarmEventTime') END AS event_time",
        "CASE WHEN parsed THEN json_extract_string(value, '$.alarmEventTime') END AS event_time,\n"
        "    CASE WHEN parsed AND json_type(value, '$.alarmGroup') = 'VARCHAR'"
        " THEN json_extract_string(value, '$.alarmGroup') END AS grp",
    ).replace(
        '  SELECT "partition", "offset", arrival, parsed, node, alarm, event_time,\n    CASE WHEN d',
        '  SELECT "partition", "offset", arrival, parsed, node, alarm, event_time, grp,\n    CASE WHEN d',
    )
    edges = duckdb_result(d, sql + """
        SELECT DISTINCT node, split_part(grp, '-', 1) || '-' || split_part(grp, '-', 2) AS incident
        FROM typed_alarms
        WHERE parsed AND node IS NOT NULL AND NOT regexp_full_match(node, '\\s*')
          AND length(grp) - length(replace(grp, '-', '')) >= 2""")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_incident = defaultdict(list)
    for node, incident in zip(edges.node, edges.incident):
        find(node)
        by_incident[incident].append(node)
    for nodes in by_incident.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.node: (r.group_id, r.size) for r in analytics.incident_node_groups(spark, d).collect()}
    assert got == want
