"""Chat template formatting with round-trip validation.

Turns are rendered verbatim and parsed back. Until the parsed turns match the source turns, the
conflicting turns are escaped and the text is rendered again. A message that contains a control
string therefore cannot be mistaken for another turn, and harmless messages are left unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.corpus import text_or_empty
from saldo.llm.tasks import iter_rows, map_batches
from saldo.operators.lookup import lookup_join
from saldo.sources.scratch import Scratch

Turn = tuple[str, str]

_PART_KEY_SCHEMA = "conv_id bigint, section bigint, part int"
_OUTPUT_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_BATCH_CHARS = 1 << 22


class ParsedTurn(NamedTuple):
    """A parsed turn, with the code point offsets of its text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A chat grammar: `begin`, then each turn's text between its role's opening and closing markers.

    A role not in `roles` is written between the first two markers of `other_role`. Escaping inserts a
    backslash after the first character of a marker, even if backslashes are already there.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Return the formatted text, its parsed turns, and the number of turns escaped to round-trip."""
        rendered = [self._render(*turn) for turn in turns]
        escaped = set()
        while True:
            formatted = self.begin + "".join(rendered)
            parsed = self.parse(formatted)
            if _is_round_trip(parsed, turns):
                return formatted, parsed, len(escaped)
            conflicts = {
                index
                for index, turn in enumerate(turns)
                if not _is_round_trip(self.parse(self.begin + rendered[index]), [turn])
            }
            if conflicts <= escaped:
                raise ValueError(
                    "the template's markers overlap, so escaping cannot keep turns apart"
                )
            for index in conflicts:
                role, text = turns[index]
                rendered[index] = self._render(self.escape(role), self.escape(text))
            escaped |= conflicts

    def parse(self, formatted: str) -> list[ParsedTurn] | None:
        """Parse the turns left to right without backtracking. Return None if the text is malformed."""
        if not formatted.startswith(self.begin):
            return None
        turns, position = [], len(self.begin)
        matches = self._marker.finditer(formatted, position)
        for opener in matches:
            if opener.start() != position or opener[0] not in self._opened:
                return None
            role, expected_closer = self._opened[opener[0]]
            if role is None:
                name_start = opener.end()
                opener = next(matches, None)
                if opener is None or opener[0] != self.other_role[1]:
                    return None
                role = self.unescape(formatted[name_start : opener.start()])
            closer = next(matches, None)
            if closer is None or closer[0] != expected_closer:
                return None
            start = opener.end()
            end = closer.start()
            position = closer.end()
            turns.append(
                ParsedTurn(role, self.unescape(formatted[start:end]), start, end)
            )
        return turns if position == len(formatted) else None

    def escape(self, text: str) -> str:
        return re.sub(self._marker_starts(""), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return (
            re.sub(self._marker_starts(r"\\"), lambda match: match[0][0], text)
            if "\\" in text
            else text
        )

    def _render(self, role: str, text: str) -> str:
        for name, opener, closer in self.roles:
            if role == name:
                return opener + text + closer
        opener, separator, closer = self.other_role
        return opener + role + separator + text + closer

    def _marker_starts(self, suffix: str) -> str:
        return "|".join(
            rf"{re.escape(m[0])}{suffix}(?=\\*{re.escape(m[1:])})" for m in self.markers
        )

    @cached_property
    def markers(self) -> list[str]:
        return [
            self.begin,
            *(marker for _, *pair in self.roles for marker in pair),
            *self.other_role,
        ]

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.markers, key=len, reverse=True)))
        )

    @cached_property
    def _opened(self) -> dict[str, tuple[str | None, str]]:
        roles_by_opener = {
            opener: (role, closer) for role, opener, closer in self.roles
        }
        return roles_by_opener | {self.other_role[0]: (None, self.other_role[2])}


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `formatted` texts with their `loss_spans`, the code point ranges of the trained role's texts.
    A typical conversation yields one row, with `is_whole` set. A very large one is split across tasks,
    with one `section` per `section_turns` turn numbers and a new `part` whenever the current one reaches
    `part_chars` characters. Each row can be parsed independently, and turns are never split.

    A null role or text is treated as empty, null turn numbers sort last, and null ids form one
    conversation. Ties are broken by role and text, and duplicates are kept. Empty input gives empty output.
    """

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section, is_multi_section), group in groupby(
            rows, key=lambda row: row[:3]
        ):
            parts = _batch_by_chars((row[3:] for row in group), part_chars)
            for part, (turns, next_turns) in enumerate(pairwise(chain(parts, [None]))):
                formatted, parsed, escaped_count = template.format(turns)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role == template.trained_role
                ]
                yield conv_id, section, part, formatted, spans, escaped_count, not (
                    is_multi_section or part or next_turns
                )

    turns_df = conversations_df.select(
        "conv_id",
        F.expr(f"turn DIV {section_turns:d}").alias("section"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        "turn",
    )
    sorted_df = (
        _flag_multi_section(turns_df)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .select("conv_id", "section", "is_spread", "role", "text")
    )
    return _map_rows(
        sorted_df,
        format_partition,
        f"{_PART_KEY_SCHEMA}, {_OUTPUT_SCHEMA}, escaped_turns int, is_whole boolean",
    )


def compute_conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums of the turns and loss-span text parsed from the formatted output.

    They let a consumer verify a training file against its source. Rows with `is_whole` set are hashed
    before the shuffle. SHA-256 is sequential, so the parts of any other conversation are shuffled and
    streamed through one task, which holds one part at a time.
    """

    def digest_single_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, formatted, spans, is_whole in rows:
            if is_whole:
                yield *part_key, None, None, *_compute_digest(
                    [(formatted, spans)], template
                )
            else:
                yield *part_key, formatted, spans, None, None, None, None, None

    def digest_multi_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, has_digest), group in groupby(
            rows, key=lambda row: (row[0], row[1] is None)
        ):
            if has_digest:
                yield from ((conv_id, *row[3:]) for row in group)
            else:
                yield conv_id, *_compute_digest((row[1:3] for row in group), template)

    formatted_df = parts_df.select(
        "conv_id", "section", "part", "formatted", "loss_spans", "is_whole"
    )
    sorted_df = (
        _map_rows(
            formatted_df,
            digest_single_part,
            f"{_PART_KEY_SCHEMA}, {_OUTPUT_SCHEMA}, {_DIGEST_SCHEMA}",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .drop("section", "part")
    )
    return _map_rows(sorted_df, digest_multi_part, f"conv_id bigint, {_DIGEST_SCHEMA}")


def _flag_multi_section(turns_df: DataFrame) -> DataFrame:
    """Add `is_spread`, true for multi-section conversations. Detecting them does not read the text column."""
    # Wrap the values in structs so that comparisons are null-safe.
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    section = F.struct("section")
    flags_df = keyed_df.groupBy("conversation").agg(
        (F.min(section) != F.max(section)).alias("is_spread")
    )
    multi_section_df, count = Scratch(turns_df.sparkSession).keep_and_count(
        flags_df.filter("is_spread")
    )
    return lookup_join(
        keyed_df, multi_section_df, "conversation", dimension_rows=count
    ).drop("conversation")


def _compute_digest(
    parts: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    """Compute counts and checksums from one conversation's (formatted text, loss spans) pairs."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for formatted, spans in parts:
        parsed = template.parse(formatted)
        loss_text = "".join(
            template.unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        turn_count += len(parsed)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _is_round_trip(parsed: list[ParsedTurn] | None, turns: Sequence[Turn]) -> bool:
    return parsed is not None and [turn[:2] for turn in parsed] == list(turns)


def _batch_by_chars(rows: Iterable[tuple], target_chars: int) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, flushing each once its strings reach `target_chars` characters."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += 1 + sum(len(value) for value in row if isinstance(value, str))
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    def to_column_batches(results: Iterable[tuple]) -> Iterator[list]:
        return (list(zip(*batch)) for batch in _batch_by_chars(results, _BATCH_CHARS))

    return map_batches(
        df, lambda batches: to_column_batches(func(iter_rows(batches))), schema
    )
