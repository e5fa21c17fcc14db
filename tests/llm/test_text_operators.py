"""Text-preparation operators against brute force, round trips and held-out rows, on small tables built here."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from alarmscope.llm import language, mixing, packing, permutation_index, personal_data, quality, simhash, token_files, url_rules
from alarmscope.llm.elias_fano import EliasFano
from alarmscope.llm.order_minhash import likeness, order_minhash

DOCS = "doc_id long, text string, source string, lang string"
# Invented sentences, one with the name of a special token; "simhash" and "size" stand in for clashing columns.
ODD = [None, "", " \n\t", "one", "one two", "a" * 5000, "word " * 3000, "Tab\tand\x0bmore", "été naïve ünder", "one two", "日本語 text",
       "The End <|endoftext|> Hello, École."]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS).withColumns({"simhash": F.lit("x"), "size": F.lit("y"), "range": F.lit(1)})


def random_texts(count: int, seed: int = 0, words: int = 60) -> list[str]:
    draw = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in draw.integers(0, 400, draw.integers(1, words))) for _ in range(count)]


# --- near-duplicates

def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs_and_union_find(spark):
    texts = random_texts(60) + ODD + random_texts(5)  # the last five repeat the first ones
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in random_texts(40, words=300)]
    found = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2]) for i in range(len(texts))]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_pairs_equal_brute_force_with_many_close_fingerprints(spark, bits):
    random = np.random.default_rng(bits)
    flips = [1 << int(a) ^ 1 << int(b) for a, b in random.integers(0, 64, (150, 2))]
    values = sorted({int(v) for v in np.array([0x0123456789ABCDEF ^ f for f in flips] + [0, 2 ** 64 - 1], np.uint64).view(np.int64)})
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "simhash long"), bits).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits}


def test_pairs_are_tallied_before_their_bits_are_compared(spark, capsys):
    # The first two share only five bytes of eight.
    prints = spark.createDataFrame([(0,), (0x010101,), (0x0101,)], "simhash long")
    found = simhash.near_pairs(prints, 2)
    assert sorted((r.a, r.b, r.shared_bytes) for r in found.collect()) == [(0, 0x0101, 6), (0x0101, 0x010101, 7)]
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # Plans are printed from the last step to the first.
    assert plan.index("bit_count") < plan.index("HashAggregate") and "bit_count" not in plan[plan.index("HashAggregate"):]


def test_posting_lists_are_never_broadcast(spark, capsys):
    # So few fingerprints that Spark would broadcast them if it were free to choose.
    simhash.near_pairs(spark.range(20).withColumnRenamed("id", "simhash"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_table_of_documents_is_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "same text here"), (2, "same text here"), (3, "other words stand there")], "doc_id long, text string")
    groups = simhash.near_duplicates(docs)
    groups.collect()
    groups.explain()  # the plan as it ran: Spark may choose a broadcast as late as that
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "same text here"), (1, "same text here"), (2, "other words stand there"), (None, "no id")],
                                 "doc_id long, text string")
    assert {r.doc_id for r in simhash.without_near_duplicates(docs).collect()} == {1, 2, None}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "same text here"), (2, "same text here"), (2, "other words stand there"), (None, "no id"), (None, "same text here")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    got = sorted((r.text, r.doc_id) for r in simhash.without_near_duplicates(docs).collect())
    assert got == [("no id", None), ("other words stand there", 2), ("same text here", 1)]


# --- URL rules

def test_longest_rule_decides_on_hosts_and_subdomains(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "b.example.net", "/en/x")]
    cases = {"http://a.net/x": "net/", "https://EXAMPLE.net/en/1?q": "example.net/en/", "http://c.example.net/de/": "net/",
             "http://b.example.net/en/xy": "b.example.net/en/x", "http://notexample.net/en/": "net/", "http://a.net": None,
             "http://net.org/": None, "a.net/x": None, None: None, "": None, "http://a.net?x=/": None}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert {u: r for u, (r, _) in got.items()} == cases
    assert got["https://EXAMPLE.net/en/1?q"][1] == "allow" and got["http://a.net/x"][1] == "block" and got[""][1] == "allow"


def test_equal_digests_are_told_apart_by_their_texts(monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda key: 7)
    path = os.path.join(tempfile.mkdtemp(), "rules")
    with open(path, "wb") as out:
        out.write(url_rules.pack_rules([("block", "aa", "/"), ("allow", "bb", "/")]))
    assert url_rules.RuleFile(path).judge(["bb", "cc", "aa"], ["/x"] * 3) == (["bb/", None, "aa/"], ["allow", None, "block"])


# --- personal data; all numbers and addresses are made up

def test_regular_forms_and_what_the_model_adds():
    texts = ["mail x.y@mail.example.com, ip 10.0.0.256 and 10.0.0.1.", "card 4000001234567899 or 4000001234567890",
             "ring +1 (555) 010-2233 now", "call me at (555) 010-7788 after six", "in 1998 it cost 12,500 dollars on page 33", ""]
    spans = personal_data.all_spans(texts, personal_data.train_model())
    named = [[(k, t[a:b], r) for k, a, b, r in s] for t, s in zip(texts, spans)]
    assert named[0] == [("email", "x.y@mail.example.com", True), ("ip", "10.0.0.1", True)]
    assert [s for s in named[1] if s[2]] == [("card", "4000001234567899", True)]
    assert named[2] == [("phone", "+1 (555) 010-2233", True)]
    assert named[3] == [("phone", "(555) 010-7788", False)]
    assert named[4] == named[5] == []


def test_numbers_are_found_within_words_without_their_surroundings():
    model = personal_data.train_model()
    # Made-up numbers, in forms that records and scripts without spaces give them.
    number, texts = "555-010-7788", ["Call tel:{} now", '{{"phone":"{}","id":7}}', "请致电{}，谢谢您的来电。", "x" * 120 + '="{}"', "a" * 5000 + " at:{}"]
    for text in texts:
        text = text.format(number)
        found = personal_data.all_spans([text], model)[0]
        assert [(kind, text[start:end]) for kind, start, end, _ in found] == [("phone", number)], text[-60:]
    text = "phone=(555)010-7788;ref=12"
    assert personal_data.mask(text, personal_data.all_spans([text], model)[0]) == "phone=[PHONE];ref=12"


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The regular forms as their plain patterns state them."""
    def luhn(number: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    digits = lambda s: "".join(c for c in s if c in "0123456789")
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, check) in checks.items() for m in re.finditer(pattern, text) if check(m[0])]


def test_regular_forms_equal_plain_patterns_on_random_texts():
    pick = random.Random(11)
    pieces = ["4111111111111111", "10.0.0.", "255", "256", "+", "1", "55", "@", "a.b", "-", " ", ".", "(", ")", "x", "é", "\n", "079"]
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randrange(1, 14)))
        assert sorted(personal_data.regular_spans(text)) == sorted(plain_spans(text)), text


def test_long_lines_of_numbers_are_read_whole():
    model = personal_data.train_model()
    text = " ".join(f"call me at (555) 010-{n} after six" for n in range(2000, 2300))
    found = [text[a:b] for _, a, b, _ in personal_data.all_spans([text], model)[0]]
    assert found == [f"(555) 010-{n}" for n in range(2000, 2300)]
    for mark in (" ", ", ", " | "):
        table = mark.join(found)
        assert [table[a:b] for _, a, b, _ in personal_data.all_spans([table], model)[0]] == found
    words = text.split()
    assert model.decode_long(words, block=50).tolist() == model.decode([words])[0].tolist()


def test_patterns_take_linear_time_on_hostile_texts():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000):
        personal_data.regular_spans(text)


def test_masking_keeps_other_text_and_nulls(spark):
    docs = spark.createDataFrame([("to a@b.co or +1 555 010 2233!",), (None,), ("",)], "text string")
    assert [r.text for r in personal_data.without_personal_data(docs).collect()] == ["to [EMAIL] or [PHONE]!", None, ""]


# --- mixing

def test_targets_fill_up_to_the_caps_and_are_met_to_the_word(spark):
    sizes = {"a": 900, "b": 300, "c": 40, None: 100}
    rows = [(i, "w " * 20, s, None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 20))]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs, mixing.ranked_weights(docs, (5, 2, 1))).toPandas()
    left, free, want = 1.5 * 1340, {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while over := [s for s in free if free[s] * left / sum(free.values()) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2.0 * sizes[s]
            free.pop(s)
        left = 1.5 * 1340 - sum(want.values())
    want |= {s: w * left / sum(free.values()) for s, w in free.items()}
    for source, part in got.groupby(got.source.fillna("-")):
        target = want[None if source == "-" else source]
        assert part.target.iloc[0] == pytest.approx(target) and abs(part.taken.sum() - target) <= 1
    assert (got.taken <= 2 * got["size"]).all()
    again = mixing.mix(docs.repartition(5), mixing.ranked_weights(docs, (5, 2, 1))).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    mixed = mixing.mixed_documents(docs, mixing.ranked_weights(docs, (5, 2, 1)))
    assert mixed.columns == docs.columns and mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == got.taken.sum()


def test_rows_without_an_id_or_with_a_repeated_one_get_their_own_share(spark):
    rows = [(None if i % 3 else i // 9, "w " * (i % 7 + 1), "ab"[i % 2], None) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = mixing.ranked_weights(docs, (5, 2))
    targets = {r.source: r.target for r in mixing.mix(docs, weights).select("source", "target").distinct().collect()}
    words = mixing.mixed_documents(docs, weights).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == pytest.approx(targets, abs=1)


# --- token files and packing

def plain_ids(text: str | None, end: int) -> list[int]:
    return Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids + [end]


def test_elias_fano_selects_and_decodes():
    random = np.random.default_rng(0)
    for top, size in ((10, 5), (10 ** 6, 3000), (2 ** 63, 500), (0, 3)):
        values = np.sort(random.integers(0, top + 1, size, dtype=np.uint64))
        code, used = EliasFano.from_buffer(np.frombuffer(EliasFano.encode(values).to_bytes(), np.uint8))
        assert (code.decode() == values).all() and (code.select(np.arange(size)) == values).all()
    with pytest.raises(IndexError):
        code.select(size)


def test_token_files_return_every_document(spark):
    folder = tempfile.mkdtemp()
    docs = odd_docs(spark).unionByName(odd_docs(spark).limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    files = token_files.write_token_files(docs, folder, vocabulary(), end_id=2)
    got = sorted(token_files.read_offsets(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *range(len(ODD))]
    start = 0
    for row, text in zip(got, [None, *ODD]):
        ids = plain_ids(text, 2)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = files.first().path
    with open(path, "rb") as source:
        held = token_files.TokenFile(source.read())
    assert [held.document(i)[-1] for i in range(len(held))] == [2] * len(held)


def test_packing_holds_every_id_once_with_little_padding(spark):
    texts = ODD + random_texts(400, words=900)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(docs, vocabulary(), end_id=1, size=512).toPandas()
    for doc, part in pieces.sort_values("start").groupby("doc_id"):
        ids = b"".join(part.ids)
        assert ids == np.array(plain_ids(texts[doc], 1), "<u4").tobytes()
        assert (part.start.to_numpy() == np.cumsum([0, *part.length])[:-1]).all() and (part.doc_tokens == len(ids) // 4).all()
    filled = pieces.groupby("sequence_id").length.sum()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert (part.offset.to_numpy() == np.cumsum([0, *part.length])[:-1]).all()
    padded = filled[[n & (n - 1) != 0 for n in filled]]
    assert filled.max() <= 512 and (512 - padded).sum() <= 0.02 * filled.sum()


def test_least_squares_finds_a_known_mix():
    a = np.random.default_rng(0).random((12, 30))
    x = np.zeros(30)
    x[[3, 8, 20]] = 5, 1, 9
    found = packing.non_negative_least_squares(a, a @ x)
    assert found.min() >= 0 and np.abs(a @ found - a @ x).max() < 1e-6


# --- fingerprints

def test_order_minhash_follows_edits_and_order(spark):
    text = " ".join(f"w{i}" for i in range(400))
    words = text.split()
    variants = {"same": text.replace(" ", "\n"), "little": " ".join(words[:390] + ["new"] * 10),
                "half": " ".join(words[:200] + [f"v{i}" for i in range(200)]), "other": " ".join(f"v{i}" for i in range(400)),
                "moved": " ".join(words[200:] + words[:200]), "twice": text + " " + text}
    docs = spark.createDataFrame([(k, text, v) for k, v in variants.items()] + [("empty", None, "")], "name string, a string, b string")
    both = order_minhash(order_minhash(docs, "a", "x"), "b", "y")
    near = {r.name: r.near for r in both.select("name", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert near["same"] == near["empty"] == 1 and near["other"] == 0
    assert near["same"] > near["little"] > near["half"] > near["other"]
    assert near["moved"] < near["same"] and near["twice"] < near["same"]


# --- neighbours

def test_order_minhash_reads_scripts_without_spaces_by_character(spark):
    pick = random.Random(2)
    text = "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(580))
    rows = [(1, text, text[:290] + "好" + text[291:]), (2, text, text[290:] + text[:290]), (3, text, "".join(pick.sample(text, 580)))]
    both = order_minhash(order_minhash(spark.createDataFrame(rows, "id long, a string, b string"), "a", "x"), "b", "y")
    near = {r.id: r.near for r in both.select("id", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert near[1] > 0.9 and near[3] < 0.1 and near[2] < near[1]


def test_neighbours_reach_the_recall_and_rank_by_score(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(1500, 32)) * random.uniform(0.5, 1.5, (1500, 1))
    vectors[500:900] = vectors[3]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.nearest(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, part in got.sort_values("rank").groupby("query_id"):
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        best = np.lexsort((np.arange(len(exact)), -exact))[:10]
        assert len(part) == 10 and (np.diff(part.score) <= 0).all() and query not in set(part.vec_id)
        assert np.allclose(part.score, vectors[part.vec_id] @ vectors[query])
        hits += len(set(best) & set(part.vec_id))
    assert got.query_id.nunique() == 75 and hits >= 0.9 * 750


# --- classifiers

def test_one_vector_of_another_length_changes_nothing(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(60)]
    for odd in range(1000, 1003):
        table = spark.createDataFrame([*rows, (odd, [1.0, 2.0])], "vec_id long, embedding array<double>")
        if odd == 1000:
            want = permutation_index.nearest(table.where("vec_id < 100"), table.where("vec_id < 3"), k=5).collect()
        assert sorted(permutation_index.nearest(table, table.where("vec_id < 3"), k=5).collect()) == sorted(want)


def test_language_and_quality_hold_on_new_texts(spark):
    random = np.random.default_rng(0)
    parts = {"aa": ["tha", "ing", "wor"], "bb": ["eau", "qui", "ère"], "cc": ["sch", "ung", "über"]}
    text = lambda lang: " ".join("".join(random.choice(parts[lang], 3)) for _ in range(random.integers(5, 80)))
    rows = [(i, text(lang), "s", lang) for i, lang in enumerate(random.choice([*parts], 600).tolist())]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.train_languages(docs.where("doc_id < 400"))
    found = language.identify_languages(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.text: r.lang_pred for r in language.identify_languages(odd_docs(spark), model).collect()}
    assert odd[None] == odd[""] == "und" and odd["one"] != "und"

    noisy = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.regexp_replace("text", " ", "!!# ")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    net = quality.train_quality(noisy, labels.where("doc_id < 400"))
    scores = quality.quality_scores(noisy.where("doc_id >= 400"), net).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scores]) > 0.95
    assert quality.train_quality(noisy, labels.limit(0)) is None


def test_a_corpus_without_language_labels_keeps_its_texts(spark):
    docs = odd_docs(spark)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(ODD) if any(map(str.isalpha, t or ""))]


# --- odd and empty tables

OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "one of each group": simhash.without_near_duplicates,
    "personal data": personal_data.find_personal_data,
    "mask": personal_data.without_personal_data,
    "mix": lambda d: mixing.mix(d, mixing.ranked_weights(d, (2, 1))),
    "mixed": lambda d: mixing.mixed_documents(d, mixing.ranked_weights(d, (2, 1))),
    "packing": lambda d: packing.pack_documents(d, vocabulary(), 1),
    "fingerprints": order_minhash,
    "languages": lambda d: language.identify_languages(d, language.train_languages(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_clashing_columns_and_empty_tables(spark, name):
    docs = odd_docs(spark)
    some = OPERATORS[name](docs).collect()
    if name not in ("one of each group", "mixed", "packing"):
        assert len(some) == len(ODD)
    assert OPERATORS[name](docs.limit(0)).collect() == []
