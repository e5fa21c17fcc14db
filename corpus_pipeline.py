"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet to the shared checkpoint folder and read again by
the next, so a lost executor never repeats an earlier stage. All but the last stage
return documents with the columns they had.

1. Language: documents without a recognisable language go; in a corpus without language labels, those without letters.
2. Near duplicates: one document of each group stays.
3. Personal data: addresses and numbers are masked in the texts.
4. Mixing: documents are repeated or left out so that sources meet their weights.
5. Packing: documents become pieces of fixed-length sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm import language, mixing, packing, personal_data, simhash
from alarmscope.llm.queries import SOURCE_WEIGHTS, _vocabulary
from alarmscope.session import work_dir

# A document's language counts as recognised from this probability on.
SURE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages of the corpus; those without letters, or like no language, go.

    If no document names its language, none can be recognised, and all documents with letters stay.
    """
    named = docs.select("doc_id", F.col("text").alias("_text"), *[c for c in docs.columns if c not in ("doc_id", "text")])
    model = language.train_languages(named, text="_text")
    if not model.names:
        return docs.where(F.col("text").rlike(language.LETTER))
    found = language.identify_languages(named, model, "_text")
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE))
    return kept.select(*[F.col("_text").alias(c) if c == "text" else F.col(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, one with the smallest id."""
    return simhash.without_near_duplicates(docs, words=3, max_bits=2)


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data; ``n_chars`` follows the new text."""
    clean = personal_data.without_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come in their target shares."""
    chosen = mixing.mixed_documents(docs, mixing.ranked_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2.0)
    return chosen.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, _vocabulary(), end_id=1, size=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("personal data", masked),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; the pieces of the packed sequences."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
