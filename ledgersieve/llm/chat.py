"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Every assistant turn becomes one example, with all earlier turns as context and only that reply as
the training target. A conversation is shuffled and rendered once, and its examples are prefixes of
that transcript. The last example holds the full transcript, so it must fit in one row. Total output
is quadratic in conversation length, so long conversations are expanded across multiple tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from ledgersieve.llm.batches import text_or_empty
from ledgersieve.operators.skew import get_shuffle_partitions

ESCAPE = "\\"
EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    To prevent turn injection, these delimiters and the ``reserved`` strings are escaped in roles
    and texts by inserting a backslash after their first character. Literal backslashes are doubled.
    """

    opening: str = "<s>"
    separator: str = "[TEXT]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )
        tail_chars = {char for control in self.controls for char in control[1:]}
        if any(control[0] in tail_chars for control in self.controls):
            raise ValueError(
                "A control string's first character may not recur inside any of them."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        for control in self.controls:
            text = replace(text, lit(control), lit(control[0] + ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def trainable_text() -> Column:
    """Return the text covered by an example's loss mask, still escaped."""
    return substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's ``transcript`` and the ``targets`` at which its examples end."""
    role = coalesce("role", lit("")).alias("role")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = (template.opening, template.escape(col("role")), template.separator)
    rendered = (
        turns.select("conv_id", "turn", role, text_or_empty())
        .withColumn("n_turns", row_number().over(turn_window).cast("long"))
        .withColumn("is_whole", lead(lit(False), default=True).over(turn_window))
        .withColumn("body", template.escape(col("text")))
        .withColumn("shown", concat(*map(lit, header), "body", lit(template.closing)))
        .withColumn(
            "loss_end",
            F.sum(length("shown")).over(running_window) - len(template.closing),
        )
        .withColumn("is_reply", col("role") == trained_role)
    )
    mask_length = when(col("is_reply"), length("body")).otherwise(0)
    loss_start = (col("loss_end") - mask_length).alias("loss_start")
    target = struct("n_turns", loss_start, "loss_end", "is_reply", "is_whole")
    ends_example = col("is_reply") | (col("is_whole") & lit(keep_unanswered))
    sorted_turns = sort_array(collect_list(struct("n_turns", "shown")))["shown"]
    return rendered.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("transcript"),
        sort_array(collect_list(when(ends_example, target))).alias("targets"),
    )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``text``, ``n_turns``, the loss mask ``[loss_start, loss_end)`` in
    zero-based code points, ``is_reply``, and ``is_whole``, which is true if no turn follows it.
    With ``keep_unanswered``, a conversation that does not end in a reply gets a final example with
    an empty mask, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept.
    A null role or text is treated as empty, and an empty reply has an empty mask. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives no examples.
    """
    transcripts = _build_transcripts(turns, template, trained_role, keep_unanswered)
    is_long = size("targets") > EXAMPLES_PER_TASK
    chunk_starts = sequence(lit(1), size("targets"), lit(EXAMPLES_PER_TASK))
    repartitioned_chunks = (
        transcripts.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("targets", F.slice("targets", col("first"), EXAMPLES_PER_TASK))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
    )
    text = left(
        "transcript", col("target.loss_end").cast("int") + len(template.closing)
    )
    return (
        transcripts.filter(~is_long)
        .union(repartitioned_chunks)
        .withColumn("target", explode("targets"))
        .select("conv_id", text.alias("text"), "target.*")
    )
