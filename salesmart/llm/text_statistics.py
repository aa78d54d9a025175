"""Text features for the document quality classifier. None of them requires a word list."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np

_PROSE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION,
    "exclamations": b"!",
    "symbols": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    "control_bytes": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_NON_LETTERS = (string.punctuation + string.digits).encode()
_SHORT_LINE_LENGTH = 30

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "repeated_word_triples",
    "lines",
    "line_length",
    "repeated_lines",
    "short_lines",
    "closed_lines",
    "list_or_teaser_lines",
)


def describe(data: bytes) -> np.ndarray:
    """Compute the :data:`STATISTICS` of a full UTF-8 document. Most are ratios, and all are 0 for empty input."""
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(
        len(data), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    entropy = -nonzero_freqs @ np.log2(nonzero_freqs)
    return np.array(
        [
            *(_CLASS_MEMBERS @ byte_freqs),
            entropy,
            *_word_statistics(data),
            *_line_statistics(data),
        ],
        np.float32,
    )


def _word_statistics(data: bytes) -> list[float]:
    words = data.split()
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    totals = [
        sum(map(len, words)),
        len(words) - len(data.translate(None, _NON_LETTERS).split()),
        len(word_counts),
        max(word_counts.values(), default=0),
        max(len(words) - 2, 0) - len(trigrams),
    ]
    return [len(words), *(total / max(len(words), 1) for total in totals)]


def _line_statistics(data: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    totals = [
        sum(map(len, lines)),
        len(lines) - len(set(lines)),
        sum(len(line) < _SHORT_LINE_LENGTH for line in lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines),
        sum(line.startswith((b"-", b"*")) or line.endswith(b"...") for line in lines),
    ]
    return [len(lines), *(total / max(len(lines), 1) for total in totals)]
