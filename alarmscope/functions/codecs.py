"""Wire codecs of the count topics: UTF-8 text keys and 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BYTES = 8


def decode_key(key: Column) -> Column:
    """Record key bytes as UTF-8 text; null stays null."""
    return key.cast("string")


def decode_long(value: Column) -> Column:
    """A big-endian signed 64-bit integer, or null unless the value is exactly 8 bytes."""
    return F.when(
        F.octet_length(value) == LONG_BYTES,
        F.conv(F.hex(value), 16, -10).cast("bigint"),
    )


def encode_long(cnt: Column) -> Column:
    """The 8-byte big-endian encoding of a BIGINT (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(cnt.cast("bigint")), 2 * LONG_BYTES, "0"))


def encode_key(key: Column) -> Column:
    """Text key as UTF-8 bytes."""
    return key.cast("binary")
