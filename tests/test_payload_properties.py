"""Payload parsing against Python's json module on generated payloads.

The payloads are generated for the test: random values of every JSON type in
the three read fields, extra and case-variant fields, and some broken texts.
"""

from __future__ import annotations

import json
import random

from alarmscope.operators.records import typed_alarms

FIELDS = {"affectedNode": "node", "vnocAlarmID": "alarm", "alarmEventTime": "event_time"}


def _value(rnd):
    kind = rnd.randrange(9)
    if kind == 0:
        return None
    if kind == 1:
        return rnd.randint(-10**6, 10**6)
    if kind == 2:
        return rnd.choice([True, False])
    if kind == 3:
        return {"a": rnd.randint(0, 9)}
    if kind == 4:
        return [rnd.randint(0, 9)]
    alphabet = "ERA015 rb​Еé-_:T+Z\"\\/\t"
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))


def _payloads(n=1500, seed=9):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        obj = {}
        for wire in FIELDS:
            if rnd.random() < 0.85:
                obj[wire if rnd.random() < 0.9 else wire.lower()] = _value(rnd)
        if rnd.random() < 0.5:
            obj["details"] = {"x": [1, {"y": "z"}]}
        items = list(obj.items())
        rnd.shuffle(items)
        text = json.dumps(dict(items), ensure_ascii=rnd.random() < 0.5)
        broken = rnd.random()
        if broken < 0.05:
            text = text[: max(1, len(text) // 2)]
        elif broken < 0.08:
            text = text.replace('"', "'")
        elif broken < 0.10:
            text = "[" + text + "]"
        out.append(text)
    return out


def _expected(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return (False, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None)
    values = [obj.get(wire) for wire in FIELDS]
    if any(isinstance(v, (dict, list)) for v in values):
        return (False, None, None, None)

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    return (True, *[text_of(v) for v in values])


def test_generated_payloads_parse_as_json_says(spark):
    texts = _payloads()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, value STRING")
    got = {r.i: (r.parsed, r.node, r.alarm, r.event_time) for r in typed_alarms(df, keep=["i"]).collect()}
    parsed = 0
    for i, t in enumerate(texts):
        want = _expected(t)
        assert got[i] == want, t
        parsed += want[0]
    # Both outcomes are well represented in the generated mix.
    assert 300 < parsed < len(texts) - 300
