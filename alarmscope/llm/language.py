"""The language of texts from a convolutional network over bytes.

The network learns from a bounded sample of labelled documents of each language. It is
applied to windows of a fixed length that cover the whole text; the language with the
highest mean probability wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.byte_conv import ByteConvNet, text_probabilities
from alarmscope.llm.quality import sampled_windows, window_bytes

WINDOW = 256
UNKNOWN = "und"
LETTER = r"\p{L}"


class LanguageModel:
    def __init__(self, names: list[str], net: ByteConvNet | None):
        self.names, self.net = names, net


def train_languages(docs: DataFrame, per_language: int = 600, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageModel:
    """A model for all values of ``lang`` in ``docs``, from about ``per_language`` documents of each.

    One window of each document is collected to the driver. Rows without a
    language, or without letters, teach nothing.
    """
    known = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    counts = {r["lang"]: r["count"] for r in docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    if not counts:
        return LanguageModel([], None)
    parts = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    rows = known.where(place < parts[F.col("lang")]).select(
        "id", "lang", sampled_windows(F.col("text"), F.col("id"), 1, WINDOW)[0].alias("piece")).collect()
    rows.sort(key=lambda r: (r["id"] is None, r["id"] or 0, r["lang"], r["piece"]))
    names = sorted({r["lang"] for r in rows})
    if not names:
        return LanguageModel([], None)
    labels = np.array([names.index(r["lang"]) for r in rows])
    return LanguageModel(names, ByteConvNet(len(names)).fit(window_bytes([r["piece"] for r in rows], WINDOW), labels))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the text alone.

    ``und`` with score 0 stands for texts that are null or have no letters, and
    for all texts if the model knows no language.
    """
    names, net = model.names, model.net
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        likely = text_probabilities(net, texts.tolist(), WINDOW)
        return pd.DataFrame({"lang_pred": [names[i] for i in likely.argmax(1)], "score": likely.max(1)})

    found = F.coalesce(F.col(text).rlike(LETTER), F.lit(False))
    guessed = docs.withColumn("_language", identify(F.col(text)))
    return guessed.withColumns({"lang_pred": F.when(found, F.col("_language.lang_pred")).otherwise(UNKNOWN),
                                "score": F.when(found, F.col("_language.score")).otherwise(0.0)}).drop("_language")
