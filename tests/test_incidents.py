"""Site and incident rollups against plain Python over the same records."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from alarmscope.plans import incidents, records
from alarmscope.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_site_and_incident_rollups_equal_plain_python(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    typed = {(r.partition, r.offset): r for r in records.typed_records(spark, folder).collect()}
    raw = {(r.partition, r.offset): r for r in read_table(spark, folder, "metadata_records").collect()}
    sites, groups = defaultdict(list), defaultdict(list)
    for position, row in typed.items():
        if not row.parsed or row.node is None or row.alarm is None:
            continue
        payload = json.loads(raw[position].value)
        site, group = payload.get("affectedSite"), payload.get("alarmGroup")
        site = None if isinstance(site, (dict, list)) else site if site is None or isinstance(site, str) else json.dumps(site)
        if site is not None:
            sites[site].append(row.node)
        if isinstance(group, str) and group.count("-") >= 2 and row.utc_time is not None:
            order = (row.utc_time, raw[position].timestamp, *position)
            groups["-".join(group.split("-")[:2])].append((order, row.node, row.alarm, site))
    got = {r.key: (r.cnt, r.nodes) for r in incidents.affected_site_counts(spark, folder).collect()}
    assert got == {s: (len(n), len(set(n))) for s, n in sites.items()}
    got = {r.incident: tuple(r)[1:] for r in incidents.incident_report(spark, folder).collect()}
    assert got == {
        g: (min(m)[0][0], max(m)[0][0], min(m)[1], min(m)[2], len(m), len({x[1] for x in m}),
            len({x[3] for x in m} - {None}), len({x[2] for x in m})) for g, m in groups.items()}
