"""Convert conversations into training examples, one per assistant reply."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    These markers and the ``reserved`` control tokens of other formats are escaped within roles and
    text by inserting a backslash after their first character, even if they are already escaped.
    All other text is unchanged, so content cannot inject a turn and escaping is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        suffixes = [token[1:] for token in self._controls]
        if (
            not all(suffixes)
            or "\\" in first_chars
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first character that "
                "occurs nowhere else in them"
            )

    @property
    def _controls(self) -> list[str]:
        return sorted({self.start, self.separator, self.end, *self.reserved})

    @property
    def _control_head(self) -> str:
        """A regex matching the first character of an escaped or unescaped control token."""
        alternatives = []
        for first_char, tokens in groupby(self._controls, key=lambda token: token[0]):
            suffixes = "|".join(re.escape(token[1:]) for token in tokens)
            alternatives.append(rf"{re.escape(first_char)}(?=\\*+(?:{suffixes}))")
        return f"({'|'.join(alternatives)})"

    def _replace(self, text: Column, pattern: str, replacement: str) -> Column:
        """Apply a regex replacement only if the text contains a control token's first character.

        Most texts do not, so they skip the regex.
        """
        first_chars = sorted({token[0] for token in self._controls})
        may_match = reduce(or_, map(text.contains, first_chars))
        return F.when(
            may_match, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    def escape(self, text: Column) -> Column:
        return self._replace(text, self._control_head, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return self._replace(text, rf"{self._control_head}\\", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of already escaped ``role`` and ``text`` structs as a single string."""
        start, separator, end = map(F.lit, (self.start, self.separator, self.end))
        rendered_turns = F.transform(
            turns, lambda t: F.concat(start, t.role, separator, t.text, end)
        )
        return F.array_join(rendered_turns, "")

    def parse(self, text: Column) -> Column:
        """Parse a rendered conversation into an array of unescaped ``role`` and ``text`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            parts = F.split(
                F.substr(rendered_turn, F.lit(len(self.start) + 1)),
                re.escape(self.separator),
            )
            role = self.unescape(parts[0])
            content = self.unescape(parts[1])
            return F.struct(role.alias("role"), content.alias("text"))

        return F.transform(
            F.array_remove(F.split(text, re.escape(self.end)), ""), parse_turn
        )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation's ``turns`` and estimate their expanded size as ``example_bytes``."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    total_bytes = F.sum(F.octet_length(role) + F.octet_length(text))
    num_replies = F.count_if(F.col("role") == ASSISTANT)
    return turns_df.groupBy("conv_id").agg(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text)).alias("turns"),
        (total_bytes * (num_replies + 1) / 2).alias("example_bytes"),
    )


def _prepare_conversations(
    conversations_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Sort and escape ``turns``, and add ``lengths`` with the number of turns in each example."""
    escaped_turns = F.transform(
        F.sort_array("turns"),
        lambda t: F.struct(*(template.escape(t[n]).alias(n) for n in ("role", "text"))),
    )

    def is_example_end(length: Column) -> Column:
        is_reply = F.col("turns")[length - 1].role == ASSISTANT
        return is_reply | (F.lit(keep_unanswered) & (length == F.size("turns")))

    lengths = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    escaped_df = conversations_df.withColumn("turns", escaped_turns)
    return escaped_df.select("*", F.explode(F.array(lengths)).alias("lengths"))


def _split_into_parts(conversations_df: DataFrame, part_bytes: int) -> DataFrame:
    """Distribute each conversation's examples round-robin into parts of roughly equal size."""
    target_parts = F.ceil(F.col("example_bytes") / part_bytes)
    num_parts = F.greatest(F.least(target_parts, F.size("lengths")), F.lit(1))
    part_lengths = F.filter(
        "lengths", lambda _, index: index % num_parts == F.col("part")
    )
    parts_df = conversations_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    # Parts grow greatly when expanded, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        conversations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return parts_df.withColumn("lengths", part_lengths).repartition(
        num_partitions, "conv_id", "part"
    )


def _build_examples(
    prepared_df: DataFrame, template: ChatTemplate, train_end_marker: bool
) -> DataFrame:
    examples_df = prepared_df.withColumn("n_turns", F.explode("lengths")).select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        template.render(F.slice("turns", 1, F.col("n_turns"))).alias("text"),
        F.col("turns")[F.col("n_turns") - 1].alias("last"),
        (F.col("n_turns") == F.size("turns")).alias("is_whole"),
    )
    is_reply = F.col("last.role") == ASSISTANT
    text_end = F.length("text").cast("bigint") - len(template.end)
    loss_start = text_end - F.when(is_reply, F.length("last.text")).otherwise(0)
    loss_end = text_end + F.when(
        is_reply & train_end_marker, len(template.end)
    ).otherwise(0)
    return examples_df.withColumns(
        {"loss_start": loss_start, "loss_end": loss_end}
    ).drop("last")


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
    part_bytes: int = 32 * 2**20,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Each example has ``conv_id``, ``n_turns``, the ``text`` of all turns up to and including its
    reply, and ``is_whole``, which is true if no turn follows. The loss span covers only the reply:
    the code points from ``loss_start`` (inclusive) to ``loss_end`` (exclusive), including the end
    marker if ``train_end_marker`` is set. With ``keep_unanswered``, a conversation that does not
    end in a reply also produces an example with its full text and an empty loss span.

    Output size is quadratic in conversation length, so conversations whose examples exceed
    ``part_bytes`` are split across tasks. All others stay partitioned by ``conv_id``, so passing a
    per-conversation transformation as ``per_conversation`` avoids shuffling them again.

    Null texts and roles are treated as empty, and a null ``conv_id`` forms its own group. Turns are
    sorted by number (nulls last), then by role and text; duplicate rows are kept as separate turns.
    Nothing is truncated, so each conversation must fit in a single row, as must its last example.
    Empty input produces empty output, and extra columns are ignored.
    """
    conversations_df = _collect_turns(turns_df)
    is_large = F.col("example_bytes") > part_bytes
    small_df = _prepare_conversations(
        conversations_df.where(~is_large), template, keep_unanswered
    )
    large_df = _prepare_conversations(
        conversations_df.where(is_large), template, keep_unanswered
    )
    small_examples_df = _build_examples(small_df, template, train_end_marker)
    large_examples_df = _build_examples(
        _split_into_parts(large_df, part_bytes), template, train_end_marker
    )
    return per_conversation(small_examples_df).unionByName(
        per_conversation(large_examples_df)
    )


def loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text within an example's loss span."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return template.unescape(F.substring("text", start + 1, end - start))
