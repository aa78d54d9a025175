"""Locality-sensitive document fingerprints: a quartile digest of hashed byte triplets.

The design follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but uses a vectorizable hash,
so the digests are not compatible with those of other tools. Triplets from each five-byte window are counted in
128 buckets. The digest has 72 hex digits and encodes a checksum, the logarithm of the length, the ratios of the
first and second quartiles of the counts to the third, and each bucket's quartile in two bits.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.llm.batches import map_text_bytes

# Unrelated texts of similar length have a distance of about 200, so larger distances carry no information.
MAX_DIFFERENCE = 300

_BUCKET_BITS = 7
_BUCKETS = 1 << _BUCKET_BITS
# The six combinations of a window's first byte with two of the other four, each hashed with its own odd multiplier.
_TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4))
_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in triplet)] for triplet in _TRIPLETS],
    np.uint64,
)
_MULTIPLIERS = np.array(
    [[pow(0x9E3779B97F4A7C15, power, 1 << 64)] for power in range(1, 7)], np.uint64
)
_WINDOWS_PER_CHUNK = 8192

_HEADER_DIGITS = 8
_LOW_BITS = 0x55555555


def digest(data: bytes) -> str:
    """Compute the fingerprint of ``data``. A window starts at every byte, so there is no minimum input length."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
        hashes = windows[start : start + _WINDOWS_PER_CHUNK].copy() & _MASKS
        hashes *= _MULTIPLIERS
        hashes >>= 64 - _BUCKET_BITS
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=_BUCKETS)

    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    ratios = [15 * quartile // max(q3, 1) for quartile in (q1, q2)]
    header = bytes(
        [zlib.crc32(data) & 0xFF, int(math.log(len(data) + 1, 1.3)), *ratios]
    )
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    return (header + body.astype(np.uint8).tobytes()).hex()


def fingerprint(text_col: str = "text") -> Column:
    """Compute the fingerprint of each full text in a column, treating null as empty."""
    return map_text_bytes(digest, StringType(), text_col)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``.

    The fingerprint depends only on the text: equal texts have equal fingerprints, null is treated as empty, and ids
    may be null or duplicated. Long texts are processed in chunks. Empty input returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint())


def difference(left: Column, right: Column) -> Column:
    """Compute the distance between two fingerprints, from 0 to :data:`MAX_DIFFERENCE`; null if either is null.

    Each bucket adds its quartile distance, doubled for lowest versus highest. The length and each ratio add 1 for
    the first step, which may be due to rounding, and 12 for each further step. A checksum mismatch adds 1.
    """

    def parse_hex(start: Column | int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(side, start + 1, digits), 16, 10).cast("long")
            for side in (left, right)
        ]

    def word_distance(start: Column) -> Column:
        a, b = parse_hex(start, 8)
        diff_bits = a.bitwiseXOR(b)
        low = diff_bits.bitwiseAND(_LOW_BITS)
        high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
        two_apart = high.bitwiseAND(F.bitwise_not(low))
        three_apart = high.bitwiseAND(low).bitwiseAND(
            F.bitwise_not(a.bitwiseXOR(F.shiftright(a, 1)))
        )
        return (
            F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(three_apart)
        )

    checksum_diff, *field_diffs = (
        F.abs(a - b)
        for a, b in (parse_hex(start, 2) for start in range(0, _HEADER_DIGITS, 2))
    )
    header_distance = F.sign(checksum_diff) + sum(
        F.greatest(diff, 12 * diff - 11) for diff in field_diffs
    )
    offsets = F.lit(list(range(_HEADER_DIGITS, _HEADER_DIGITS + _BUCKETS // 2, 8)))
    total = F.aggregate(
        offsets,
        header_distance.cast("int"),
        lambda acc, start: acc + word_distance(start),
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DIFFERENCE))
    )


def similarity_score(left: Column, right: Column) -> Column:
    """Convert :func:`difference` to a score from 0 (unrelated) to 1 (identical fingerprints)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE
