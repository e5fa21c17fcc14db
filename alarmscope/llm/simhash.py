"""SimHash near-duplicates through an index over the byte positions of the fingerprints.

A document's fingerprint has 64 bits; a bit is set if it is set in over half
of the hashes of the document's word shingles. Two documents are near
duplicates if their fingerprints differ in at most ``max_bits`` bits. Then at
most ``max_bits`` of the eight bytes differ, so a pair must share at least
``8 - max_bits`` bytes at the same positions.

The inverted index posts every distinct fingerprint under each choice of one
position fewer, with the bytes there. Two fingerprints with s bytes in common meet in
C(s, 7 - max_bits) of these lists, so the number of lists in which a pair meets tells how many
bytes it shares. Pairs below the guaranteed minimum are dropped by this count, and
the others are verified on all bits. Lists over single bytes would hold a 256th of all
fingerprints each; lists over several bytes stay short however many documents there are.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.operators.graph import edge_components
from alarmscope.session import materialize, numbered_rows

HASH_SEED = 42
# Shingles hashed at a time, so that very long texts need little memory.
BLOCK = 1 << 16


def simhash(text: str | None, words: int = 3) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    found = (text or "").encode().lower().split()  # of bytes: only A-Z and ASCII white space
    if not found:
        return 0
    width = min(words, len(found))
    total = len(found) - width + 1
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width))))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        count = min(BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s, _ in zip(shingles, range(count))), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint's 64 bits as a long. A null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", of(F.col(text)))


def _byte(fingerprint: str, position: int):
    return F.shiftrightunsigned(F.col(fingerprint), 8 * position).bitwiseAND(255)


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) for all pairs a < b of distinct ``simhash`` values that differ in at most ``max_bits`` bits."""
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be from 1 to 4: beyond, too few bytes of a near pair need be equal")
    least = 8 - max_bits
    posted_bytes = least - 1
    keys = []
    for number, kept in enumerate(combinations(range(8), posted_bytes)):
        mask = np.array([255 if i in kept else 0 for i in range(8)], np.uint8).view("<i8")[0]
        keys.append(F.struct(F.lit(number).cast("byte").alias("positions"),
                             F.col("simhash").bitwiseAND(F.lit(int(mask))).alias("bytes")))
    posted = prints.select("simhash").distinct().select("simhash", F.explode(F.array(*keys)).alias("k")).select(
        "simhash", "k.positions", "k.bytes")
    # Spark estimates the size of the lists from the fingerprints before they are posted, and would broadcast lists that
    # fit no driver. A merge join shuffles both sides whatever the estimate.
    met = posted.withColumnRenamed("simhash", "a").join(
        posted.withColumnRenamed("simhash", "b").hint("merge"), ["positions", "bytes"])
    tallied = met.where("a < b").groupBy("a", "b").agg(F.count("*").alias("lists"))
    shared = F.create_map(*[F.lit(x) for s in range(posted_bytes, 8) for x in (comb(s, posted_bytes), s)])[F.col("lists").cast("int")]
    # The verification names the tally, so that it stays behind it.
    differing = F.when(F.col("shared_bytes") >= least, F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))
    return tallied.withColumn("shared_bytes", shared).where(differing <= max_bits).select("a", "b", "shared_bytes")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is the SimHash in 16 hex digits. ``component_id`` is the
    smallest id among all documents reachable over near-duplicate links, the
    document itself included. Copies share a fingerprint and are linked
    through it, so a group of any size costs one row per document. Texts that
    are null, empty or without words have fingerprint zero and are linked like
    any other. Rows without an id are grouped too, but never give the smallest
    id. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", words)
                         .select("doc_id", "simhash"))
    first = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    # These tables grow with the documents. Merge joins keep them out of the driver, through which a broadcast would pass.
    linked = edge_components(near_pairs(prints, max_bits), "a", "b").hint("merge")
    rooted = first.join(linked, F.col("simhash") == F.col("vertex"), "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest.hint("merge"), "root").select("simhash", "component_id")
    return prints.join(groups.hint("merge"), "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    Of rows that repeat this id, one stays. A row without an id stays only if no row of its group has one.
    """
    rows = numbered_rows(docs, "_row")
    # Rows without an id come last.
    place = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    placed = rows.select(place.alias("place"), F.col(text).alias("text"))
    copies = near_duplicates(placed, "place", "text", words, max_bits).where("doc_id.row != component_id.row").select(
        F.col("doc_id.row").alias("_copy"))
    return rows.join(copies, F.col("_row") == F.col("_copy"), "left_anti").drop("_row")
