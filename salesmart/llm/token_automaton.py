"""Compile byte-pair encoding (BPE) merges into a DFA whose transitions are labelled with tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It
starts from a single state with a self-loop on every byte, then applies each merge ``(u, v)`` in rank order:

* wherever a ``u`` transition is followed by a ``v`` transition, add a ``uv`` transition spanning both;
* redirect the ``u`` transitions to a new copy of their target state that has no ``v`` transition.

The resulting DFA accepts exactly the token sequences that BPE produces. Each word therefore matches a unique path,
and the labels on that path are its encoding.

Two properties keep the transition table small. All transitions with the same label share a target state. A state
that disallows ``v`` also disallows the later tokens built by extending ``v`` to the right. With suitable numbering,
those tokens form a contiguous column range, so each state's row is stored as a short sorted list of the boundaries
between allowed (open) and disallowed (closed) ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

_START_STATE = 0
_NO_TOKEN = -1


class Merge(NamedTuple):
    """A BPE merge rule: the ids of the two input tokens and of the merged token."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A tokenization DFA built from ``merges``, highest priority first. ``labels`` holds each token's bytes."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]):
        self.labels = list(labels)
        alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
        _validate_merges(alphabet, merges)
        extensions = defaultdict(deque)
        for merge in merges:
            extensions[merge.left].append(merge.merged)
        first_column, self._column = _assign_column_indices(
            alphabet, extensions, len(labels)
        )

        # During construction, each state is represented by its row. ``extensions`` holds only unprocessed merges.
        target_rows = {token: array("i") for token in alphabet}
        for left, right, merged in merges:
            if (
                left in target_rows
                and right in target_rows
                and bisect_right(target_rows[left], self._column[right]) % 2 == 0
            ):
                low = (
                    first_column[extensions[right][0]]
                    if extensions[right]
                    else self._column[right]
                )
                target_rows[merged] = target_rows[right]
                target_rows[left] = _close_column_range(
                    target_rows[left], low, self._column[right] + 1
                )
            extensions[left].popleft()

        self._store_states(target_rows)
        self._index_labels(sorted(target_rows, key=self.labels.__getitem__))

    def step(self, state: int, token: int) -> int | None:
        """Return the state reached from ``state`` on ``token``, or ``None`` if there is no such transition."""
        return (
            None
            if bisect_right(self._rows[state], self._column[token]) & 1
            else self._target[token]
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the word it decodes to."""
        state = _START_STATE
        for token in tokens:
            if (state := self.step(state, token)) is None:
                return False
        return True

    def encode(self, word: bytes) -> list[int]:
        """Encode ``word`` as token ids by finding its path through the DFA.

        Tries the longest token first and backtracks as needed. Only one path reaches any offset in the word,
        so no offset is visited twice and the running time is linear in the word's length.
        """
        labels = self.labels
        prefix_tokens = self._shorter
        step = self.step
        longest_match = self._longest
        path, state, offset = [], _START_STATE, 0
        while offset < len(word):
            token = longest_match(word, offset)
            while (next_state := step(state, token)) is None:
                while (token := prefix_tokens[token]) == _NO_TOKEN:
                    token = path.pop()
                    offset -= len(labels[token])
                    state = self._target[path[-1]] if path else _START_STATE
            path.append(token)
            state = next_state
            offset = offset + len(labels[token])
        return path

    def _longest(self, word: bytes, start: int) -> int:
        """Return the longest token that matches ``word`` at offset ``start``."""
        node, children = 0, self._children
        for byte in word[start : start + self._longest_label]:
            if (child := children.get(node << 8 | byte)) is None:
                break
            node = child
        return self._matched[node]

    def _store_states(self, target_rows: dict[int, array]) -> None:
        """Assign ids to the reachable states, deduplicating states with identical rows."""
        state_ids = {b"": _START_STATE}
        self._target: list[int | None] = [None] * len(self.labels)
        for token, row in target_rows.items():
            self._target[token] = state_ids.setdefault(row.tobytes(), len(state_ids))
        self._rows = [array("i", row) for row in state_ids]

    def _index_labels(self, sorted_tokens: list[int]) -> None:
        """Build a byte trie from tokens sorted by label. Each node stores its longest matching prefix token."""
        self._children: dict[int, int] = {}
        self._matched = [_NO_TOKEN]
        self._shorter = [_NO_TOKEN] * len(self.labels)
        self._longest_label = max(map(len, self.labels))
        for token in sorted_tokens:
            node = 0
            for byte in self.labels[token]:
                child = self._children.setdefault(node << 8 | byte, len(self._matched))
                if child == len(self._matched):
                    self._matched.append(self._matched[node])
                node = child
            self._shorter[token], self._matched[node] = self._matched[node], token


def _validate_merges(alphabet: list[int], merges: Sequence[Merge]) -> None:
    if len(alphabet) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    known_tokens = set(alphabet)
    for merge in merges:
        if (
            merge.left not in known_tokens
            or merge.right not in known_tokens
            or merge.merged in known_tokens
        ):
            raise ValueError(f"{merge} must make a new token out of earlier ones")
        known_tokens.add(merge.merged)


def _assign_column_indices(
    alphabet: list[int], extensions: dict[int, deque], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return the first column of each token's extension subtree and its own column, in post-order by merge rank."""
    first_column = [0] * vocab_size
    column = [0] * vocab_size
    next_column = 0
    stack = [(token, False) for token in alphabet]
    while stack:
        token, children_visited = stack.pop()
        if children_visited:
            column[token], next_column = next_column, next_column + 1
        else:
            first_column[token] = next_column
            stack += [
                (token, True),
                *((child, False) for child in reversed(extensions.get(token, ()))),
            ]
    return first_column, column


def _close_column_range(row: array, low: int, high: int) -> array:
    """Return a copy of ``row`` that also disallows the columns in ``[low, high)``."""
    low_index = bisect_left(row, low)
    high_index = bisect_right(row, high)
    boundaries = [
        boundary
        for boundary, index in ((low, low_index), (high, high_index))
        if index % 2 == 0
    ]
    return row[:low_index] + array("i", boundaries) + row[high_index:]
