"""Quality scores of texts from a byte-level convolutional network.

The network learns from a bounded sample of labelled documents and reads whole texts
as overlapping chunks of bytes. The document's score is the mean of its
chunks' probabilities of label 1, weighted by their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.byte_conv import ByteConvNet, text_probabilities
from alarmscope.session import small_side

CHUNK = 512
WIDTHS = (3, 8)


def sampled_windows(text: Column, key: Column, number: int, length: int) -> Column:
    """``number`` pieces of up to ``length`` characters from places of the text that depend on ``key``."""
    room = F.greatest(F.char_length(text) - length, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64(key, F.lit(i)), room).cast("int") + 1 for i in range(number)]
    return F.array(*[F.substring(text, s, length) for s in starts])


def window_bytes(pieces: list[str], length: int) -> np.ndarray:
    """One row of ``length`` bytes for each piece, cut or filled with zeros."""
    return np.array([np.frombuffer(p.encode()[:length].ljust(length, b"\0"), np.uint8) for p in pieces])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> ByteConvNet | None:
    """A network that tells label 1 from 0, from at most ``sample`` documents with labels; None if there are none.

    Two chunks of each document are collected to the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).alias("_label"))
    part = min(1.0, 1.2 * sample / max(known.count(), 1))
    order = F.xxhash64("_id", F.lit("quality"))
    chosen = known.where(F.pmod(order, F.lit(1 << 20)) < int(part * (1 << 20))).orderBy(order).limit(sample)
    rows = docs.where(F.length(text) > 0).join(small_side(chosen), F.col(doc_id) == F.col("_id")).select(
        "_id", "_label", sampled_windows(F.col(text), F.col("_id"), 2, CHUNK).alias("pieces")).collect()
    rows.sort(key=lambda r: (r["_id"], r["pieces"]))
    if not rows:
        return None
    data = window_bytes([p for r in rows for p in r["pieces"]], CHUNK)
    return ByteConvNet(2, WIDTHS).fit(data, np.repeat([int(r["_label"]) for r in rows], 2), epochs=6)


def quality_scores(docs: DataFrame, net: ByteConvNet | None, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the probability of label 1. Only the text counts; null is read as empty. Without a network all scores are 0.5."""
    if net is None:
        return docs.withColumn(out, F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_probabilities(net, texts.tolist(), CHUNK)[:, 1])

    return docs.withColumn(out, score(F.col(text)))
