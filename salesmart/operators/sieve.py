"""Bloom filter joins, which avoid shuffling most of a wide table when few of its rows match.

The key set may be too large to broadcast, but its Bloom filter never is: it has at most 2^20 words, and each key
sets three bits in one word. Rows rejected by the filter cannot match. The rest, including false positives (about
3% at ten million keys), go through a regular join, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.parallelism import estimated_bytes

_MAX_FILTER_WORDS = 2**20
# About four 64-bit hashes.
_KEY_BYTES_PER_WORD = 32


def _bloom_word_and_mask(key: str, num_words: int) -> tuple[str, str]:
    hash_expr = f"xxhash64({key})"
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >>> {shift}) & 63))" for shift in (0, 6, 12)
    )
    return f"({hash_expr} >>> 18) % {num_words}", mask


def bloom_filter_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to the materialized table ``keys``, pre-filtering with a Bloom filter sized to that table."""
    word, mask = map(
        F.expr,
        _bloom_word_and_mask(
            key,
            min(estimated_bytes(keys) // _KEY_BYTES_PER_WORD + 1, _MAX_FILTER_WORDS),
        ),
    )
    bloom_filter = keys.groupBy(word.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_match = [
        F.col("sieve_word") == word,
        F.col("sieve_bits").bitwiseAND(mask) == mask,
    ]
    return (
        df.join(F.broadcast(bloom_filter), might_match)
        .select(df.columns)
        .join(keys.hint("shuffle_hash"), key)
    )


def membership_query(
    table: str,
    columns: Sequence[str],
    keys_table: str,
    key: str,
    num_words: int = _MAX_FILTER_WORDS,
) -> str:
    """Build SQL that selects ``columns`` from ``table`` and flags rows whose ``key`` is ``listed`` in ``keys_table``.

    The key must have the same type in both relations. A matching row is returned once per occurrence of its key
    in ``keys_table``. The query is returned as a string so that it can be used in a view definition.
    """
    word, mask = _bloom_word_and_mask(key, num_words)
    bloom_sql = f"SELECT {word} AS sieve_word, bit_or({mask}) AS sieve_bits FROM {keys_table} GROUP BY {word}"
    select_list = ", ".join(columns)
    probe_sql = f"SELECT /*+ BROADCAST(sieve) */ {select_list} FROM {table} LEFT JOIN ({bloom_sql}) sieve ON sieve_word = {word}"
    missing_bits = f"(({mask}) & ~coalesce(sieve_bits, 0L))"
    return f"""
        SELECT {select_list}, false AS listed FROM ({probe_sql} WHERE {missing_bits} != 0)
        UNION ALL
        SELECT {select_list}, listed_key IS NOT NULL AS listed FROM ({probe_sql} WHERE {missing_bits} = 0)
        LEFT JOIN (SELECT {key} AS listed_key FROM {keys_table}) ON {key} = listed_key"""
