"""Mixing sources to target weights by capped water-filling.

The words of the mix are shared among the sources by weight. A source whose
share exceeds ``max_epochs`` times its size is clamped there, and what it
leaves is shared again among the others until none is above. A source then
needs ``target / size`` repetitions of its documents: all of them are taken as
often as the whole part says, and the fraction is a seeded sample, the first
documents in an order by hash up to the words still needed. The document on
that border is taken in part, so a source meets its target to the word.

Everything is a DataFrame expression. The sample needs no global sort: hashes
are counted in ranges, and only the documents in a source's border range are
ordered, so a source with a third of all documents spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmscope.session import materialize, numbered_rows, small_side

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of the sampling hash; the border range of a source holds about this part of its documents.
HASH_RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, total: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): how many words of each source the mix takes.

    Weights must be 0 or more. The targets sum to ``total``, or to
    ``max_epochs`` times all sizes if that is less.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    sources = materialize(sources)
    level = 0.0
    clamped = -1
    while True:
        # What is left after the clamped sources, per unit of the others' weight.
        above = F.col("weight") * F.lit(level) > cap
        row = sources.agg(F.count(F.when(above, 1)).alias("n"), F.sum(F.when(above, cap)).alias("taken"),
                          F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if row["n"] == clamped or not row["weight"]:
            break
        clamped, level = row["n"], max(total - (row["taken"] or 0.0), 0.0) / row["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) per row of ``docs``.

    ``weights`` has (source, weight), with a null source for documents
    without one; sources it lacks get no words. The mix has ``share`` times
    the words of all documents. ``taken`` is how many words of the document it
    takes: whole repetitions, plus all or the first words of one more. Reruns
    with equal ``seed`` agree. Texts that are null or empty take nothing.
    """
    return _shares(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")),
                   weights, share, max_epochs, seed)


def _shares(sized: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int) -> DataFrame:
    """``mix`` for (doc_id, source, size), and ``row`` if there is one: a number that tells rows with equal ids apart."""
    sized = materialize(sized)
    row = [c for c in sized.columns if c == "row"]
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.toDF("_weighed", "weight")
    sources = totals.join(weights, F.col("source").eqNullSafe(F.col("_weighed")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    total = (sized.agg(F.sum("size")).first()[0] or 0) * share
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    planned = source_targets(sources, total, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("whole")).withColumn(
        "wanted", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    # Nulls leave the hash as it is, so the row number only counts where there is no id.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), *[F.when(F.col("doc_id").isNull(), F.col(c)) for c in row])
    placed = sized.withColumn("order", order).withColumn("range", F.pmod(order, F.lit(HASH_RANGES)).cast("int"))
    by_range = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = by_range.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # The range in which the sample of each source ends; none where nothing more is wanted.
    border = (reached.join(small_side(planned.where("wanted > 0")), F.col("source").eqNullSafe(F.col("_source")))
              .where("before < wanted and before + words >= wanted")
              .select(F.col("source").alias("_bordered"), F.col("range").alias("border"), "before"))
    plan = small_side(materialize(
        planned.join(border, F.col("_source").eqNullSafe(F.col("_bordered")), "left").drop("_bordered")))
    docs_planned = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    inside = Window.partitionBy("source").orderBy("order", "doc_id", "size", *row).rowsBetween(Window.unboundedPreceding, -1)
    on_border = F.col("range") == F.col("border")
    left = F.col("wanted") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    columns = ["doc_id", "source", "size", *row, "source_size", "target"]
    ends = docs_planned.where(on_border).withColumn("extra", F.greatest(F.least(F.col("size"), left), F.lit(0)))
    rest = docs_planned.where(~F.coalesce(on_border, F.lit(False))).withColumn(
        "extra", F.when(F.col("range") < F.col("border"), F.col("size")).otherwise(F.lit(0)))
    return rest.unionByName(ends).select(*columns, (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def ranked_weights(docs: DataFrame, cycle: tuple[int, ...], source: str = "source") -> DataFrame:
    """(source, weight): the sources in code-point order, null last, with the weights of ``cycle`` in turn.

    The sources, one row each, are numbered in a single task.
    """
    names = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix with the columns of ``docs``, one row for each repetition.

    A document taken in part has the text up to its last word taken. Documents
    that the mix leaves out, and those without words, are missing. Rows that
    repeat an id, or have none, get a share of their own; which of them are in
    the sample may differ between reruns.
    """
    rows = numbered_rows(docs, "_row")
    sized = rows.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        F.col("_row").alias("row"))
    taken = _shares(sized, weights, share, max_epochs, seed).where("taken > 0").select(
        F.col("row").alias("_sized"), F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    repeated = rows.join(taken, F.col("_row") == F.col("_sized")).withColumn("_copy", F.explode(copies))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words), "")
    part = F.when(words < F.col("_size"), first).otherwise(F.col(text))
    return repeated.select(*[part.alias(c) if c == text else F.col(c) for c in docs.columns])
