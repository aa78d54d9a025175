"""Byte-level BPE encoding and decoding of documents using a compiled automaton."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Mapping
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Regex, pre_tokenizers

from salesmart.llm.batches import map_text_bytes, map_arrow_scalars
from salesmart.llm.corpus import read_table
from salesmart.llm.token_automaton import Merge, TokenAutomaton

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes that map to their own code points in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class _WordCache(dict):
    """A bounded cache of packed token ids for recently encoded words."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        packed_ids = array("i", self._encode(word.encode())).tobytes()
        if len(self) == _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


class Tokenizer:
    """Splits text on special tokens, pre-tokenizes with the ``words`` regex and encodes with the automaton."""

    def __init__(
        self,
        automaton: TokenAutomaton,
        words: re.Pattern,
        special_tokens: Mapping[str, int],
    ):
        self.automaton = automaton
        self._special_tokens = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._at_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = words

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. Special tokens in the text map to their own ids; none are inserted."""
        packed_ids = []
        for index, part in enumerate(self._at_special_tokens.split(text)):
            if index % 2:
                packed_ids.append(array("i", [self._special_tokens[part]]).tobytes())
            else:
                packed_ids += map(self._memory.__getitem__, self._words.findall(part))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self.automaton.encode)


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in ``tokenizers`` format, by default from ``TOKENIZER_DIR``."""
    token_bytes, merges, special_tokens = _read_vocabulary(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return Tokenizer(
        TokenAutomaton(token_bytes, merges), _word_pattern(), special_tokens
    )


def _read_vocabulary(
    path: str | Path,
) -> tuple[list[bytes], list[Merge], dict[str, int]]:
    """Read the token bytes, merges and special tokens. The parsed JSON is freed before these are compiled."""
    config = json.loads(Path(path).read_bytes())
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(non_printable_bytes, start=0x100))
    special_tokens = {
        added_token["content"]: added_token["id"]
        for added_token in config["added_tokens"]
    }
    id_to_bytes = {
        vocab[token]: token.translate(byte_decoder).encode("latin-1")
        for token in vocab.keys() - special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        Merge(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
    ]
    return (
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        merges,
        special_tokens,
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column encoding each document's full text, without truncation or padding.

    Null and empty texts produce no tokens. Rows are encoded independently without a shuffle, so document ids may
    be null or duplicated. Empty input produces empty output.
    """
    token_ids = map_text_bytes(
        lambda data: tokenizer.encode(data.decode(errors="replace")),
        ArrayType(IntegerType()),
    )
    return docs.withColumn("token_ids", token_ids)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids`` with the automaton's arc labels, keeping special tokens.

    Null arrays decode to an empty string, null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = pa.array(tokenizer.automaton.labels, pa.binary())

    def decode(token_ids: pa.ListScalar) -> str:
        return (
            _decode_token_ids(token_bytes, token_ids.values.drop_null().to_numpy())
            if token_ids.is_valid
            else ""
        )

    return encoded_df.withColumn(
        "decoded", map_arrow_scalars(decode, StringType(), F.col("token_ids"))
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents` to use one Python worker per task instead of two."""
    token_bytes = pa.array(tokenizer.automaton.labels, pa.binary())

    def round_trip(data: bytes) -> tuple[np.ndarray, str]:
        token_ids = tokenizer.encode(data.decode(errors="replace"))
        return token_ids, _decode_token_ids(token_bytes, token_ids)

    result_schema = (
        StructType()
        .add("token_ids", ArrayType(IntegerType()))
        .add("decoded", StringType())
    )
    round_trip_df = docs.withColumn(
        "token_ids", map_text_bytes(round_trip, result_schema)
    )
    return round_trip_df.withColumns(
        {name: F.col("token_ids")[name] for name in result_schema.names}
    )


def _decode_token_ids(token_bytes: pa.Array, token_ids: np.ndarray) -> str:
    _, _, data_buffer = token_bytes.take(
        token_ids[(token_ids >= 0) & (token_ids < len(token_bytes))]
    ).buffers()
    return str(data_buffer, "utf-8", "replace")


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added_token[name]
            for added_token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without a normalizer or further options"
        )


@cache
def _word_pattern() -> re.Pattern:
    """Build the pre-tokenizer regex: contractions, character-class runs with optional leading space, and whitespace."""
    letters, digits, spaces = (
        _code_point_ranges(char_class) for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    space_class = _regex_character_class(spaces)
    run_patterns = [
        f" ?{_one_or_more_pattern(ranges)}"
        for ranges in (
            letters,
            digits,
            _complement_ranges(sorted(letters + digits + spaces)),
        )
    ]
    return re.compile(
        "|".join(
            [
                "'(?:s|t|re|ve|m|ll|d)",
                *run_patterns,
                f"[{space_class}]+(?![^{space_class}])",
                f"[{space_class}]+",
            ]
        )
    )


def _code_point_ranges(char_class: str) -> list[tuple[int, int]]:
    """Get the code point ranges of ``char_class`` from ``tokenizers``, since they vary between Unicode versions.

    Query one block at a time: the library allocates hundreds of bytes per character, which the process retains.
    """
    splitter = pre_tokenizers.Split(Regex(f"[^{char_class}]+"), "removed")
    block_size = 0x800
    ranges = []
    for start in chain(
        range(0, 0xD800, block_size), range(0xE000, 0x40000, block_size)
    ):
        for run, _ in splitter.pre_tokenize_str(
            "".join(map(chr, range(start, start + block_size)))
        ):
            is_contiguous = ranges and ranges[-1][1] + 1 == ord(run[0])
            ranges.append(
                (ranges.pop()[0] if is_contiguous else ord(run[0]), ord(run[-1]))
            )
    return ranges


def _complement_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    starts = [0, *(high + 1 for _, high in ranges)]
    ends = [*(low - 1 for low, _ in ranges), 0x10FFFF]
    return [(start, end) for start, end in zip(starts, ends) if start <= end]


def _regex_character_class(ranges: list[tuple[int, int]]) -> str:
    return "".join(rf"\U{low:08x}-\U{high:08x}" for low, high in ranges)


def _one_or_more_pattern(ranges: list[tuple[int, int]]) -> str:
    """Build a regex matching one or more characters in ``ranges``.

    Python scans ranges above U+FFFF linearly, so only non-BMP characters are tested against them.
    """
    bmp_class = _regex_character_class(
        [(low, min(high, 0xFFFF)) for low, high in ranges if low <= 0xFFFF]
    )
    non_bmp_class = _regex_character_class(
        [(max(low, 0x10000), high) for low, high in ranges if high > 0xFFFF]
    )
    return rf"(?:[{bmp_class}]+|[\U00010000-\U0010ffff](?<=[{non_bmp_class}]))+"


def run_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer()
    encoded_df = encode_documents(read_table(spark, source_dir, "documents"), tokenizer)
    return decode_documents(encoded_df, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
