"""Queries of the text-preparation operators over a folder of tables.

Each takes (spark, tables_dir), reads ``documents``, ``pages``, ``labels`` or
``embeddings`` there, and returns one row per document, page, piece or
neighbour, with checksums in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm import hilbert_shards, language, mixing, packing, permutation_index, personal_data, quality, simhash, token_files, url_rules, whitening
from alarmscope.session import work_dir

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SOURCE_WEIGHTS = (5, 2, 1)
KEEP_SCORE = 0.3
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(doc_id: str, folds: int) -> Column:
    """Which of the folds a document is in, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and the group it belongs to, at two bits or less."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_bits=2)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts of regular personal data by kind, their checksum, and all spans found."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    regular = F.filter("personal_data", lambda s: s["regular"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(regular, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(regular), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, at two epochs at most."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.ranked_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2.0).drop("source")


def token_file_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files, read back from the files."""
    folder = work_dir(spark, "token-files")
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, _vocabulary(), end_id=2)
    return token_files.read_offsets(files, folder)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with checksums of their ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary(), end_id=1, size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return permutation_index.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    net = quality.train_quality(docs, _table(spark, tables_dir, "labels").where(_fold("doc_id", 5) != 0))
    return quality.quality_scores(docs, net).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train_languages(docs.where(_fold("doc_id", 4) != 2))
    return language.identify_languages(docs, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, sharded by source, language and range of ids."""
    text = F.col("text").cast("binary")
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = hilbert_shards.hilbert_shards(docs, ["source", "lang", "doc_id"], shards, ties=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every vector; a deviation beyond 64 bits is null."""
    found = whitening.whitened(_table(spark, tables_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
