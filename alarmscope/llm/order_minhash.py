"""Order MinHash fingerprints, whose likeness follows the edit distance between texts.

A text is the set of its k-mers, here runs of ``k`` words (characters, in scripts without spaces), each numbered by
how often it has occurred so far. Their hashes fall into ``buckets`` ranges. In
each, the ``tuple_size`` smallest hashes are selected, put back into the order in
which they stand in the text, and hashed together. Texts share such an element only
if they share the k-mers and their order, so moved passages count as changes,
unlike in plain MinHash.

Every step is a built-in function on the words of one row: there is no Python,
and nothing is exploded or shuffled, whatever the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A k-mer's place takes the low bits of its number, its hash the high ones. No array has more places than these bits tell apart.
PLACE_BITS = 31
# Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _hash_of(number: Column) -> Column:
    return F.shiftright(number, PLACE_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    """The hash's high bits and the place in one number, so that sorting is on plain numbers."""
    low = (1 << PLACE_BITS) - 1
    return hashed.bitwiseAND(F.lit(~low)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(low)))


def _occurrence(numbers: Column, i: Column) -> Column:
    """How many numbers of the same hash stand before place ``i`` of the sorted ``numbers``.

    Equal hashes stand together, so strides of halving length find the first of them.
    """
    own = _hash_of(F.get(numbers, i))

    def stride(first: Column, length: Column) -> Column:
        return F.when((first >= length) & (_hash_of(F.get(numbers, first - length)) == own), first - length).otherwise(first)

    lengths = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])
    first = F.aggregate(lengths, i, stride)
    return F.when((i > 0) & (_hash_of(F.get(numbers, i - 1)) == own), i - first).otherwise(F.lit(0))


def order_minhash(docs: DataFrame, text: str = "text", out: str = "fingerprint", k: int = 2, buckets: int = 64,
                  tuple_size: int = 2) -> DataFrame:
    """``docs`` with ``out``, an array of longs with one element for each bucket that has a k-mer.

    The highest bits of an element name its bucket. A text of fewer than ``k``
    words, and the last words of any text, give shorter k-mers. Null, empty and
    blank texts have an empty fingerprint. ``buckets`` must be a power of two.
    """
    if buckets < 1 or buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    bucket_shift = 64 - buckets.bit_length() + 1
    names = [f"_omh_{s}" for s in ("words", "kmers", "numbered", "smallest")]
    words, kmers, numbered, smallest = map(F.col, names)

    def bucket(number: Column) -> Column:
        return F.shiftrightunsigned(number, bucket_shift) if buckets > 1 else F.lit(0).cast("long")

    def signed_order(number: Column) -> Column:
        """Buckets in the order in which sorting puts them."""
        return F.shiftright(number, bucket_shift) if buckets > 1 else F.lit(0).cast("long")

    split = F.filter(F.split(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), UNSPACED, " $1 "), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    kmer = lambda w, i: _packed(F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)]), i)
    number = lambda n, i: _packed(F.xxhash64(_hash_of(n), _occurrence(kmers, i)), n)
    # The first tuple_size numbers of each bucket: the one so many places before is in another bucket.
    select = lambda n, i: (i < tuple_size) | (signed_order(F.get(numbered, i - tuple_size)) != signed_order(n))

    def element(n: Column, i: Column) -> Column:
        """For the first number of a bucket, the bucket and a hash of its k-mers in text order; else null."""
        own = F.filter(F.slice(smallest, i + 1, tuple_size), lambda m: signed_order(m) == signed_order(n))
        place = F.lit((1 << PLACE_BITS) - 1)
        in_order = F.transform(F.array_sort(F.transform(own, lambda m: F.struct(
            m.bitwiseAND(place).alias("place"), _hash_of(m).alias("hash")))), lambda m: m["hash"])
        low = (1 << bucket_shift) - 1 if buckets > 1 else -1
        marked = F.xxhash64(in_order).bitwiseAND(F.lit(low)).bitwiseOR(F.shiftleft(bucket(n), bucket_shift) if buckets > 1 else F.lit(0))
        return F.when((i == 0) | (signed_order(F.get(smallest, i - 1)) != signed_order(n)), marked)

    found = docs.withColumn(names[0], split)
    found = found.withColumn(names[1], F.sort_array(F.transform(words, kmer)))
    found = found.withColumn(names[2], F.sort_array(F.transform(kmers, number)))
    found = found.withColumn(names[3], F.filter(numbered, select))
    return found.withColumn(out, F.array_compact(F.transform(smallest, element))).drop(*names)


def likeness(a: Column, b: Column, buckets: int = 64) -> Column:
    """Part of the buckets used by either fingerprint in which both agree, from 0 to 1; 1 for two empty ones."""
    shift = 64 - buckets.bit_length() + 1
    used = lambda f: F.transform(f, lambda e: F.shiftrightunsigned(e, shift) if buckets > 1 else F.lit(0).cast("long"))
    either = F.size(F.array_union(used(a), used(b)))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex numbers joined by dots."""
    return F.array_join(F.transform(fingerprint, lambda e: F.lower(F.hex(e))), ".")
