"""Envelope files: validate a whole file, then unwrap its payloads in array order.

An envelope is one strict JSON array whose every element is an object with
exactly one property, ``metadata``, holding a string. One bad element rejects
the whole file; an empty array is a valid file with no payloads. Each file is
parsed once, in the task that holds it; nothing about a file is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmscope.functions.payload import JSON_OPTIONS, SEAL, sealed, whole

# Fixed envelope schema: every element a map, so extra or missing properties stay visible.
ENVELOPE_SCHEMA = "array<array<map<string,variant>>>"
ENVELOPE_PROPERTY = "metadata"
# An element like an envelope, so that both have one type.
ENVELOPE_SEAL = f'[{{"{SEAL}":1}}]'


def _element_fault(m: Column) -> Column:
    """Why one element is unacceptable, or null when it is fine."""
    kind = F.schema_of_variant(m[ENVELOPE_PROPERTY])
    return (
        F.when(m.isNull(), F.lit("null element"))
        .when(~F.array_contains(F.map_keys(m), ENVELOPE_PROPERTY), F.lit("missing metadata"))
        .when(F.size(m) != 1, F.lit("extra property"))
        .when(kind == "VOID", F.lit("metadata is null"))
        .when(kind != "STRING", F.concat(F.lit("metadata is "), F.lower(kind)))
    )


def judged(files: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``content`` of each file with (valid, elements, reason, payloads).

    ``payloads`` holds the strings of a valid file in array order; ``reason``
    names the first fault of an invalid one. The parse and the search for faults
    are projections of their own and the verdict comes from a generator, so a
    later filter on it never repeats them.
    """
    content, body = F.col("content"), F.get("_read", F.lit(0))
    end = F.get(F.get("_read", F.lit(1)), F.lit(0))[SEAL]
    read = files.select(*keep, "content", F.from_json(sealed(content, ENVELOPE_SEAL), ENVELOPE_SCHEMA, JSON_OPTIONS).alias("_read"))
    faults = F.filter(
        F.transform(body, lambda m, i: F.concat(F.lit("element "), i.cast("string"), F.lit(": "), _element_fault(m))),
        lambda r: r.isNotNull(),
    )
    reason = (
        F.when(content.isNull(), F.lit("no content"))
        .when(~whole(F.col("_read"), end), F.lit("not a strict JSON array"))
        .otherwise(F.get(faults, F.lit(0)))
    )
    found = read.select(*keep, "content", "_read", reason.alias("_reason"))
    valid = F.col("_reason").isNull()
    verdict = F.struct(
        valid.alias("valid"),
        F.when(valid, F.size(body)).alias("elements"),
        F.col("_reason").alias("reason"),
        F.when(valid, F.transform(body, lambda m: m[ENVELOPE_PROPERTY].cast("string"))).alias("payloads"),
    )
    return found.select(*keep, "content", F.inline(F.array(verdict)))


def directly_in(path: Column, directory: str) -> Column:
    """True when ``path`` lies directly in ``directory`` (not in a subfolder)."""
    prefix = directory.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (F.length(rest) > 0) & ~rest.contains("/")


def validate(files: DataFrame, landing_dir: str) -> DataFrame:
    """Per file: path, loaded (directly in the landing folder), valid, elements, reason."""
    loaded = directly_in(F.col("path"), landing_dir).alias("loaded")
    return judged(files, ["path"]).select("path", loaded, "valid", "elements", "reason")


def payload_rows(found: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with (position, payload) for every element of the valid files in a ``judged`` table."""
    return found.where("valid").select(*keep, F.posexplode("payloads").alias("position", "payload"))


def unwrap(files: DataFrame) -> DataFrame:
    """(path, position, payload) for every element of every valid file in ``files``."""
    return payload_rows(judged(files, ["path"]), ["path"])


def rejected_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Loaded files that are not valid envelopes, with the reason, for quarantine."""
    loaded = files.where(directly_in(F.col("path"), landing_dir))
    return judged(loaded, ["path"]).where("not valid").select("path", "content", "reason")
