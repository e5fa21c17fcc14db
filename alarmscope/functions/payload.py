"""Alarm payload parsing.

A payload is one JSON object sent as the value of a raw record. Three of its
fields are read by exact, case-sensitive name; everything else is ignored.
Parsing is strict about the envelope of the payload (one JSON object, double
quotes only) but lenient about its content (unknown fields are skipped, missing
or null fields become null, numbers and booleans become their JSON text). An
object or array in any of the three read fields rejects the whole payload.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire names of the alarm fields the counting job reads, mapped to our column names.
NODE_FIELD = "affectedNode"
ALARM_FIELD = "vnocAlarmID"
EVENT_TIME_FIELD = "alarmEventTime"
READ_FIELDS = {NODE_FIELD: "node", ALARM_FIELD: "alarm", EVENT_TIME_FIELD: "event_time"}

# The site an alarm affects; read where a query asks for it.
SITE_FIELD = "affectedSite"

# The name of the property that ends every frame. No text can hold it, since each run draws its own.
SEAL = f"seal-{secrets.token_hex(16)}"
# The column that carries a payload whose numbers the parser may have rewritten.
WRITTEN = "_written"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_schema(extra_fields: tuple[str, ...] = ()) -> str:
    """DDL of a sealed payload: objects with each read field as VARIANT, and the seal.

    VARIANT keeps the JSON type of each field so objects and arrays can be told
    apart from scalars without a second parse.
    """
    names = list(READ_FIELDS) + [f for f in extra_fields if f not in READ_FIELDS]
    fields = ", ".join(f"`{n}`: VARIANT" for n in names)
    return f"ARRAY<STRUCT<{fields}, `{SEAL}`: INT>>"


def sealed(value: Column, seal: str = f'{{"{SEAL}":1}}') -> Column:
    """``value`` as the first of two elements of a JSON array, the second being ``seal``.

    The parser stops at the end of the first JSON value it reads and would accept any text
    after it. Within the array, such text is a fault, or another element, or parts the value from its seal.
    """
    return F.concat(F.lit("["), value, F.lit(f",{seal}]"))


def whole(elements: Column, seal: Column) -> Column:
    """Whether a sealed text was one JSON value and nothing else; ``seal`` is what the last element holds under its name."""
    return F.coalesce((F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & seal.isNotNull(), F.lit(False))


def _is_container(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def _field(j: Column, wire: str) -> Column:
    return F.get(j, F.lit(0)).getField(wire)


def payload_json(value: Column, extra_fields: tuple[str, ...] = ()) -> Column:
    """The one JSON parse of a payload: its fields as VARIANT, and the seal."""
    return F.from_json(sealed(value), payload_schema(extra_fields), JSON_OPTIONS)


def payload_ok(j: Column) -> Column:
    """Whether a parsed payload ``j`` is usable: one JSON object, no container in a read field.

    False for null, blank, non-object, single-quoted or truncated text, for text
    after the object, and when any read field holds an object or array.
    """
    ok = whole(j, F.get(j, F.lit(1)).getField(SEAL))
    for wire in READ_FIELDS:
        ok = ok & ~_is_container(_field(j, wire))
    return ok


def _written_number(value: Column, wire: str) -> Column:
    """The number that the outermost object in ``value`` holds under ``wire``, as written; of several, the last.

    Reads the text as a row of strings, brackets, colons and numbers, and keeps count of the brackets.
    """
    plain = F.regexp_replace(value, r"(?s)\\.", "_")
    tokens = F.regexp_extract_all(plain, F.lit(r'("[^"]*"|[\[\]{}:]|-?[0-9][0-9.eE+-]*)'), F.lit(1))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("name"), F.lit("").alias("before"), F.lit(None).cast("string").alias("number"))

    def read(seen: Column, token: Column) -> Column:
        first = F.left(token, F.lit(1))
        depth = seen["depth"] + F.when(first.isin("{", "["), 1).when(first.isin("}", "]"), -1).otherwise(0)
        held = (seen["before"] == ":") & (seen["depth"] == 1) & (seen["name"] == f'"{wire}"') & first.rlike("[-0-9]")
        return F.struct(
            depth.alias("depth"), F.when(first == '"', token).otherwise(seen["name"]).alias("name"),
            token.alias("before"), F.when(held, token).otherwise(seen["number"]).alias("number"))

    return F.aggregate(tokens, start, read, lambda seen: seen["number"])


def _normalised(field: Column) -> Column:
    """Whether the parser may have rewritten a scalar: a fraction, an exponent or a signed zero."""
    kind = F.schema_of_variant(field)
    return F.coalesce(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | ((kind == "BIGINT") & (field.cast("string") == "0")), F.lit(False))


def payload_fields(j: Column, ok: Column, value: Column, extra_fields: tuple[str, ...] = ()) -> Column:
    """``struct<parsed, node, alarm, event_time, *extra, _written>`` from a parsed payload ``j``.

    ``ok`` is the payload's ``payload_ok`` flag; when false every field is
    null. Numbers and booleans become text. Extra fields are
    returned as text only when they hold a JSON string; the site also when it is a number or boolean.
    ``_written`` is the payload where a number's text has to be read from it by ``as_written``, else null.
    """
    parts = [ok.alias("parsed")]
    reread = F.lit(False)
    for wire, name in READ_FIELDS.items():
        parts.append(F.when(ok, _field(j, wire).cast("string")).alias(name))
        reread = reread | _normalised(_field(j, wire))
    for extra in extra_fields:
        if extra in READ_FIELDS:
            continue
        v = _field(j, extra)
        wanted = ~_is_container(v) if extra == SITE_FIELD else F.schema_of_variant(v) == "STRING"
        parts.append(F.when(ok & wanted, v.cast("string")).alias(extra))
        if extra == SITE_FIELD:
            reread = reread | _normalised(v)
    return F.struct(*parts, F.when(ok & reread, value).alias(WRITTEN))


def as_written(fields: DataFrame) -> DataFrame:
    """The output of ``payload_fields`` with each number as the payload has it, without ``_written``.

    The search is a projection of its own, because it would keep the parse before it out of generated code.
    """
    wires = {name: wire for wire, name in READ_FIELDS.items()} | {SITE_FIELD: SITE_FIELD}

    def text(name: str) -> Column:
        if name not in wires:
            return F.col(name)
        number = F.coalesce(_written_number(F.col(WRITTEN), wires[name]), name)
        return F.when(F.col(WRITTEN).isNotNull() & F.col(name).rlike("^[-0-9]"), number).otherwise(F.col(name)).alias(name)

    return fields.select(*[text(c) for c in fields.columns if c != WRITTEN])


# The payload field that carries the incident an alarm belongs to.
GROUP_FIELD = "alarmGroup"


def incident_id(group: Column) -> Column:
    """Incident id: the alarm group up to, not including, its second '-'; null with fewer than two."""
    dashes = F.length(group) - F.length(F.regexp_replace(group, "-", ""))
    return F.when(dashes >= 2, F.substring_index(group, "-", 2))
