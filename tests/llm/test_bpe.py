"""Tests for BPE encoding and decoding against a reference implementation and the tokenizers library."""

import hashlib
import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import tokenizers

from salesmart.llm.bpe import (
    DEFAULT_VOCABULARY,
    decode_documents,
    encode_and_decode,
    encode_documents,
    load_tokenizer,
    run_token_round_trip,
)
from salesmart.llm.token_automaton import Merge, TokenAutomaton
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    table,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def merge_by_rank(word, merges):
    tokens = list(word)
    token_by_pair = {(left, right): token for left, right, token in merges}
    while candidates := [
        (token_by_pair[pair], pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in token_by_pair
    ]:
        token, pos = min(candidates)
        tokens[pos : pos + 2] = [token]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    token_ids = list(b"ab")
    while len(merges) < 12:
        left, right = rng.choices(
            token_ids, [1 / len(vocab[token]) ** 2 for token in token_ids], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            token_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(vocab, merges)
    for word in map(bytes, product(b"ab", repeat=9)):
        assert automaton.encode(word) == merge_by_rank(word, merges)
    for tokens in map(list, product(token_ids, repeat=3)):
        assert automaton.accepts(tokens) == (
            tokens == merge_by_rank(b"".join(vocab[t] for t in tokens), merges)
        )


def test_unicode_tokenization_matches_library(tokenizer, library):
    rng = random.Random(0)
    chars = [
        chr(code_point)
        for code_point in range(0, 0x110000, 7)
        if not 0xD800 <= code_point < 0xE000
    ][:40_000]
    parts = [
        *map(chr, range(256)),
        "'s",
        "'LL",
        " the",
        "  ",
        "\n",
        "\u2028",
        "\u3000",
        "<|endoftext|>",
        "123",
    ]
    texts = [
        "a".join(chars),
        *("".join(rng.choices(parts + parts[-9:] * 20, k=40)) for _ in range(1000)),
    ]
    for text in [*texts, "a" * 20_001, " " * 5000 + "x", "=" * 9999, "\U0010ffff"]:
        assert (
            tokenizer.encode(text).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_corpus_round_trip_matches_library(spark, corpus_dir, texts, library):
    expected = []
    for doc_id, encoding in zip(
        texts, library.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        hash_inputs = ",".join(map(str, encoding.ids)), library.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(encoding.ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert sorted(
        map(tuple, run_token_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_round_trip_preserves_edge_case_rows(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a<|endoftext|>b"),
        (7, "twice"),
        (7, "twice"),
        (9, "long " * 300_000),
    ]
    actual = decode_documents(
        encode_documents(documents(spark, rows), tokenizer), tokenizer
    ).collect()
    assert [row.decoded for row in actual] == [text or "" for _, text in rows]
    assert encode_and_decode(documents(spark, rows), tokenizer).collect() == actual
    assert_extra_columns_preserved(actual)
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decoding_invalid_token_sequences_matches_library(spark, tokenizer, library):
    truncated_ids = tokenizer.encode("日本😀").tolist()[:-1]
    tokens_df = table(
        spark,
        [(truncated_ids,), (None,), ([64, None, -1, 99_999, 65],)],
        token_ids=pa.list_(pa.int32()),
    )
    assert [
        row.decoded for row in decode_documents(tokens_df, tokenizer).collect()
    ] == [library.decode(truncated_ids), "", "ab"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
