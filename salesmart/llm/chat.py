"""Chat formatting: a finite-state machine validates role order, and a template renders turns as segments.

Conversations are split into blocks of turns. Each block is first reduced to a mapping from every possible entry
state to its exit state. A prefix scan over these mappings gives each block's actual entry state, so the blocks of
a very long conversation can be validated and formatted in parallel tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REJECTED = "start", "rejected"


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the allowed role order, and which text contributes to the training loss.

    A turn is rendered as ``turn_start``, the role, ``role_end``, the text and ``turn_end``. ``transitions`` maps
    each state and allowed role to the next state; a conversation is complete if it ends in one of ``final_states``.

    Within roles and texts, the n-th of ``control_strings`` is replaced by ``escape`` followed by the digit n, and
    ``escape`` itself is followed by 0. This prevents text from injecting a turn and keeps escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self):
        reserved = self._reserved(in_role=True)
        if len(self.escape) != 1 or self.escape.isdigit() or len(reserved) > 10:
            raise ValueError(
                "use one character other than a digit to escape at most eight control strings"
            )
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in reserved[1:]
        ):
            raise ValueError(
                "a control string must not be empty, start with a digit or hold the escape character"
            )
        if not all(
            any(c in marker for c in self.control_strings)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "the start and the end of a turn must each hold a control string"
            )

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """``text`` without any control string."""
        for code, marker in enumerate(self._reserved(in_role)):
            text = F.replace(text, F.lit(marker), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Restore the original text from the output of :meth:`escaped`."""
        for code, marker in reversed(list(enumerate(self._reserved(in_role)))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(marker))
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Apply one state transition. A disallowed role leads to the absorbing state ``rejected``."""
        transition_map = F.from_json(
            F.lit(json.dumps(self.transitions)), "map<string,map<string,string>>"
        )
        return F.coalesce(transition_map[state][role], F.lit(REJECTED))

    def segments(self, role: Column, text: Column) -> list[Column]:
        """Render one turn as structs of ``kind``, ``text`` and ``loss``."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.turn_start),
            self.escaped(role, in_role=True),
            F.lit(self.role_end),
        )
        layout = {
            "header": (header, F.lit(False)),
            "content": (self.escaped(text), is_trained),
            "end": (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
        }
        return [
            F.struct(
                F.lit(kind).alias("kind"), rendered.alias("text"), loss.alias("loss")
            )
            for kind, (rendered, loss) in layout.items()
        ]

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substr(rendered, F.lit(len(self.turn_start) + 1))
            role = F.substring_index(body, self.role_end, 1)
            text = F.substr(body, F.length(role) + len(self.role_end) + 1)
            return F.struct(
                self.unescaped(role, in_role=True).alias("role"),
                self.unescaped(text).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _reserved(self, in_role: bool) -> list[str]:
        return [
            self.escape,
            *self.control_strings,
            *([self.role_end] if in_role else []),
        ]


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 256
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``) as segments; other columns are ignored.

    Returns ``conv_id``, ``position`` (consecutive from 0 within a conversation), ``turn``, ``role``, the
    ``state`` after the turn, ``kind``, the escaped ``text`` and ``loss``.

    No rows are dropped: an out-of-order turn and all later turns get the state ``rejected``. Rows are ordered by
    ``turn``, nulls last, then by role and text, so a duplicate row counts as another turn. A null role or text is
    treated as empty, rows with a null ``conv_id`` form one conversation, and empty input returns no segments.
    """
    turn_num = F.col("turn")
    block = F.struct(
        "conv_id",
        turn_num.isNull().alias("unnumbered"),
        F.floor(turn_num / block_turns).alias("number"),
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    by_block = turns.select(block.alias("block"), "turn", role, text).groupBy("block")
    block_roles = by_block.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role"))).role.alias("roles")
    )
    block_contents = by_block.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    entry = F.col("entry")
    states = _scan_left(F.col("turns.role"), entry.state, template.next_state)
    with_entry = block_contents.join(
        _block_entry_states(block_roles, template), "block"
    )
    with_states = with_entry.withColumn("state", F.slice(states, 2, F.size("turns")))
    rows = with_states.select(
        "block.conv_id",
        "entry",
        F.posexplode(F.arrays_zip("turns", "state")).alias("index", "row"),
    )
    rows = rows.select(
        "conv_id",
        (entry.turns + F.col("index")).alias("earlier"),
        "row.turns.*",
        "row.state",
    )

    segments = template.segments(F.col("role"), F.col("text"))
    exploded = rows.select(
        "*", F.posexplode(F.array(segments)).alias("index", "segment")
    )
    position = F.col("earlier") * len(segments) + F.col("index")
    return exploded.select(
        "conv_id", position.alias("position"), "turn", "role", "state", "segment.*"
    )


def assemble_examples(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per conversation from :func:`format_turns` output; each must fit in a row.

    Returns ``conv_id``, ``segments`` (``position``, ``text`` and ``loss``, in order), the ``formatted`` text,
    ``in_order`` (no turn was rejected) and ``complete`` (the conversation also ends in a final state).
    """
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "text", "loss"))).alias(
            "segments"
        ),
        F.max_by("state", "position").alias("state"),
    )
    return conversations.select(
        "conv_id",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        (F.col("state") != REJECTED).alias("in_order"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse :func:`assemble_examples` output and compute digests of the turns and of the text included in the loss."""
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss).text, ""
    )
    parsed = examples.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": template.unescaped(loss_text),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def _scan_left(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the running results of folding ``step`` over ``items``."""

    def append_next(acc: Column, item: Column) -> Column:
        return F.concat(acc, F.array(step(F.element_at(acc, -1), item)))

    return F.aggregate(items, F.array(initial), append_next)


def _block_entry_states(block_roles: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each block's ``entry``: its initial ``state`` and the number of preceding ``turns``."""
    states = F.lit(list(template.transitions))

    def make_entry(state: Column, turn_count: Column) -> Column:
        return F.struct(state.alias("state"), turn_count.cast("long").alias("turns"))

    def apply_block(entry: Column, effect: Column) -> Column:
        state = F.coalesce(
            F.map_from_arrays(states, effect.exits)[entry.state], F.lit(REJECTED)
        )
        return make_entry(state, entry.turns + effect.turns)

    exits = F.transform(
        states, lambda state: F.aggregate("roles", state, template.next_state)
    )
    effects = block_roles.select(
        F.struct("block", exits.alias("exits"), F.size("roles").alias("turns")).alias(
            "effect"
        )
    )
    conversations = effects.groupBy("effect.block.conv_id").agg(
        F.sort_array(F.collect_list("effect")).alias("effects")
    )
    entries = _scan_left(
        F.col("effects"), make_entry(F.lit(START), F.lit(0)), apply_block
    )
    with_entries = conversations.withColumn(
        "entry", F.slice(entries, 1, F.size("effects"))
    )
    return with_entries.select(F.inline(F.arrays_zip("effects", "entry"))).select(
        "effects.block", "entry"
    )
