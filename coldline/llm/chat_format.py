"""Writes conversations as one text each, by a declarative template, with a loss mask.

A template names a pair of markers for each role, and the roles whose texts are
learned. A finite-state machine walks the turns, checks their order and emits text
segments with a loss flag. Markers that occur inside a turn's text are escaped, so
the turns can be read back from the formatted text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around each role's text; other roles get ``other``, with their name escaped.

    No marker may end as another begins, or holds the escape character: text and
    markers that meet could then read as a marker.
    """

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[:]", "[/ROLE]")
    learned: tuple[str, ...] = ("assistant",)
    #: Which roles may follow a role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        for a in self.markers:
            for b in self.markers:
                if ESCAPE in a or any(b.startswith(a[i:]) for i in range(1, len(a))):
                    raise ValueError(f"markers {a!r} and {b!r} cannot be told apart where they meet")

    @property
    def markers(self) -> list[str]:
        return [*(m for pair in self.roles.values() for m in pair), *self.other]

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile(f"(?={'|'.join(map(re.escape, [ESCAPE, *self.markers]))})(.)", re.S)

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.markers)) + ")")

    def escape(self, text: str) -> str:
        """Break up every marker by an escape after its first character; double the escapes."""
        return self._special.sub(lambda m: m[1] + ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(.)\\", r"\1", text, flags=re.S)

    def segments(self, turns: list[tuple[str, str]]) -> Iterator[tuple[str, bool]]:
        """Text segments of a conversation, each with its loss flag."""
        for role, text in turns:
            if role in self.roles:
                begin, end = self.roles[role]
            else:
                begin, end = self.other[0] + self.escape(role) + self.other[1], self.other[2]
            yield begin, False
            yield self.escape(text), role in self.learned
            yield end, False

    def order_error(self, turns: list[tuple[str, str]]) -> int | None:
        """The first turn that may not stand where it does."""
        state = ""
        for at, (role, _) in enumerate(turns):
            if role not in self.follows.get(state, ()):
                return at
            state = role
        return None

    def read_back(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted conversation."""
        begins = {begin: role for role, (begin, _) in self.roles.items()}
        parts, turns, at = self._marker.split(formatted), [], 1
        while at < len(parts):
            if parts[at] in begins:
                turns.append((begins[parts[at]], self.unescape(parts[at + 1])))
                at += 4
            else:
                turns.append((self.unescape(parts[at + 1]), self.unescape(parts[at + 3])))
                at += 6
        return turns


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation, its turns in order of ``turn`` (then role and text).

    Returns ``conv_id``, ``n_turns``, ``order_error`` (the first turn out of order, from 0;
    null if all are in order), ``formatted`` and ``segments``: an array of (``text``,
    ``loss``) that add up to ``formatted``. Conversations out of order are formatted too.
    A missing text or role counts as empty, a missing turn number comes first, rows
    without a ``conv_id`` are one conversation, and repeated rows stay.
    """
    template = template or ChatTemplate()
    turns = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
        .alias("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, errors, texts, parts = [], [], [], []
            for turns_ in batch.column("turns"):
                said = [(t["role"], t["text"]) for t in turns_.as_py()]
                found = list(template.segments(said))
                counts.append(len(said))
                errors.append(template.order_error(said))
                texts.append("".join(text for text, _ in found))
                parts.append([{"text": text, "loss": loss} for text, loss in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(counts, pa.int64()), pa.array(errors, pa.int64()),
                 pa.array(texts, pa.string()),
                 pa.array(parts, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))],
                ["conv_id", "n_turns", "order_error", "formatted", "segments"])

    return turns.mapInArrow(write, "conv_id bigint, n_turns bigint, order_error bigint, formatted string, "
                                   "segments array<struct<text:string,loss:boolean>>")


def chat_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of what can be read back from formatted conversations, for comparing runs.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256``
    and ``loss_chars`` the unescaped text under the loss mask.
    """
    template = template or ChatTemplate()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted_, segments in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "segments"))):
                turns = template.read_back(formatted_)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(formatted_)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                        "loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def read_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("conv_id bigint, turn bigint, role string, text string").parquet(
        os.path.join(tables_dir, "conversations.parquet"))
