"""Tests for repeated substring removal against a brute-force, sliding-window reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from salesmart.llm.fragments import Fragmenter
from salesmart.llm.repeats import (
    RepeatSearchConfig,
    remove_repeats,
    find_repeat_groups,
    run_repeat_removal,
)
from salesmart.llm.suffix_array import EnhancedSuffixArray
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def windows(data, length):
    return (data[start : start + length] for start in range(len(data) - length + 1))


def reference_remove_repeats(texts, min_length):
    """Map each text to its removed ``(start, length)`` spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for data in encoded for window in windows(data, min_length)
    )
    results = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, min_length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", repeat_mask)
        ]
        results[text] = spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
    return results


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_finds_all_occurrences_of_maximal_repeats(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choices(b"\x00a", k=rng.randint(3, 30))) for _ in range(5)]
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for length in range(3, len(text) + 1):
            for start, window in enumerate(windows(text, length)):
                occurrences[window].add((text_index, start))

    def is_maximal(substring):
        extensions = [
            b"\x00" + substring,
            b"a" + substring,
            substring + b"\x00",
            substring + b"a",
        ]
        return len(occurrences[substring]) > max(
            1, *(len(occurrences.get(extension, ())) for extension in extensions)
        )

    suffix_array = EnhancedSuffixArray(texts, [len(text) - 2 for text in texts])
    actual = [
        (
            length,
            sorted(zip(suffix_array.text[interval], suffix_array.offset[interval])),
        )
        for length, interval in suffix_array.maximal_repeats(3)
    ]
    assert sorted(actual) == sorted(
        (len(substring), sorted(occurrences[substring]))
        for substring in occurrences
        if is_maximal(substring)
    )


@pytest.mark.parametrize("choices", [1, 2, 25])
def test_each_window_maps_to_one_fragment_with_content_defined_key(choices):
    data = f"{generate_text(1, 6000)}{'ab' * 500}{generate_text(1, 6000)}{'z' * 300}".encode()
    key_by_window, window_starts = {}, []
    for key, start, end, may_have_repeats in Fragmenter(50, choices).cut(data):
        fragment_windows = list(windows(data[start:end], 50))
        window_starts += range(start, start + len(fragment_windows))
        assert all(
            key_by_window.setdefault(window, key) == key for window in fragment_windows
        )
        assert len(fragment_windows) <= 2 * choices and (
            may_have_repeats or len(set(fragment_windows)) == len(fragment_windows)
        )
    assert window_starts == list(range(len(data) - 49))


def test_corpus_repeat_removal_matches_reference(spark, corpus_dir, texts):
    reference = reference_remove_repeats(list(texts.values()), 400)
    expected = []
    for doc_id, text in sorted(texts.items()):
        (spans, remaining_bytes), size = reference[text], len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, run_repeat_removal(spark, corpus_dir).collect())) == expected
    )


def test_handles_skewed_keys_periodic_text_and_edge_case_rows(spark):
    passage = generate_text(1, 30)
    halves = (generate_text(2, 20)[:30], generate_text(3, 20)[:30])
    texts = [
        *EDGE_CASE_TEXTS,
        "q" * 50,
        "r" * 51,
        "ab" * 40_000,
        *halves,
        "".join(halves),
        f"é{'-' * 49}",
        f"©{'-' * 49}",
    ]
    texts += [
        f"{generate_text(n, 10)} {passage} {generate_text(n + 100, 10)}"
        for n in range(10, 70)
    ]
    texts += [
        generate_text(4, 20_000) + generate_text(4, 12),
        *(passage[:pos] + "#" + passage[pos:] for pos in range(0, 180, 7)),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 30)),
        (None, generate_text(6, 30)),
        (900, generate_text(7, 30)),
        (900, generate_text(7, 30)),
    ]
    actual = remove_repeats(
        documents(spark, rows), RepeatSearchConfig(min_length=50, max_fragments=3)
    ).collect()
    assert len(actual) == len(rows)
    expected = reference_remove_repeats([text for _, text in rows], 50)
    assert {
        row.text: (list(map(tuple, row.removed)), row.kept) for row in actual
    } == expected
    assert_extra_columns_preserved(actual)


def test_repeat_groups_include_all_occurrences(spark):
    passage = generate_text(1, 25)
    texts = [
        f"{generate_text(n + 10, 9)}{n}{passage}{n}".encode() for n in range(4)
    ] + [f"{passage}|{passage}".encode()] * 2
    groups = defaultdict(list)
    docs_df = documents(
        spark, [(doc_id, data.decode()) for doc_id, data in enumerate(texts)]
    )
    for row in find_repeat_groups(docs_df, RepeatSearchConfig(min_length=50)).collect():
        groups[
            row.repeat_id, texts[row.doc_id][row.start : row.start + row.length]
        ].append((row.doc_id, row.start))
    assert (
        len({repeat_id for repeat_id, _ in groups}) == len(groups)
        and max(map(len, groups.values())) == 8
    )
    for (_, substring), occurrences in groups.items():
        expected = [
            (doc_id, pos)
            for doc_id, data in enumerate(texts)
            for pos in range(len(data))
            if data.startswith(substring, pos)
        ]
        assert sorted(occurrences) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
