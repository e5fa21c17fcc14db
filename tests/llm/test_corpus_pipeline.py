"""The whole pipeline, and operators on empty tables, on small tables built here."""

from __future__ import annotations

import os
import tempfile

import numpy as np

import corpus_pipeline
from alarmscope.llm import permutation_index, quality, token_files, url_rules

# Invented words of two languages.
WORDS = {"en": ["the", "river", "with", "stone", "house", "would", "there", "night"], "de": ["der", "fluss", "mit", "stein", "haus", "würde", "dort", "nacht"]}


def test_the_pipeline_packs_clean_documents_and_leaves_copies_and_personal_data_out(spark):
    draw = np.random.default_rng(8)
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(draw.choice(WORDS[lang], 80)) + f" {i}.", lang, f"s{i % 3}"))
    rows += [(1000 + i, rows[i][1], rows[i][2], rows[i][3]) for i in range(20)]
    rows += [(2000, None, "en", "s0"), (2001, "", None, None), (2002, "!!! 123", "en", "s1"), (2003, rows[5][1] + " Call +1 555 010 7788.", "de", "s1")]
    folder = tempfile.mkdtemp()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "char_length(text) as n_chars").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    # Copies went, texts without letters went, and the mix took at least some of each language.
    assert ids and not ids & {*range(1000, 1020), 2000, 2001, 2002}
    assert {i % 2 for i in ids if i < 1000} == {0, 1}
    places: dict[int, list] = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 2048


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = tempfile.mkdtemp() + "/tokens"
    files = token_files.write_token_files(docs, folder, vocabulary, end_id=2)
    assert token_files.read_offsets(files, folder).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "net", "/")]).count() == 0
    assert permutation_index.nearest(vectors, vectors, k=3).count() == 0
    assert quality.quality_scores(docs, quality.train_quality(docs, labels)).count() == 0
