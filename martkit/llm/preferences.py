"""Convert pairs of chosen and rejected conversations into preference training examples.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form
its completion, with a loss mask that selects the assistant's tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, concat, expr, lit, transform
from tiktoken import Encoding

from martkit.llm.vocabularies import encode_text, read_byte_bpe, vocabulary_path
from martkit.operators.ordered import OrderedGroups
from martkit.scratch import broadcast_if_small, scratch_table

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Maximum turns per side in one row, so that no conversation has to fit in a single task.
TURNS_PER_PART = 1_024

_SECTIONS = ("prompt", "chosen", "rejected")
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `start`, role, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.start), turn["role"], lit("\n"))
            return concat(header, turn["text"], lit(f"{self.end}\n"))

        return array_join(transform(turns, render_turn), "")

    def tokenizer(self, path: str | None = None) -> Encoding:
        """Load a tokenizer from the rank file at `path`, with `start` and `end` as special tokens."""
        return read_byte_bpe(
            path or vocabulary_path(DEFAULT_TOKENIZER), [self.start, self.end]
        )

    def encode(
        self, turns: list[dict], tokenizer: Encoding
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and a loss mask that is 1 for the trained role's text and end tokens."""
        start_id, end_id = map(tokenizer.encode_single_token, (self.start, self.end))
        newline_ids = encode_text(tokenizer, "\n")
        ids = []
        mask = []
        for turn in turns:
            role_ids = encode_text(tokenizer, f"{turn['role']}\n")
            text_ids = encode_text(tokenizer, turn["text"])
            is_trained = turn["role"] == self.trained_role
            ids += [start_id, *role_ids, *text_ids, end_id, *newline_ids]
            mask += (
                [0] * (1 + len(role_ids))
                + [is_trained] * (len(text_ids) + 1)
                + [0] * len(newline_ids)
            )
        return np.array(ids, np.int32), np.array(mask, np.int8)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: Encoding | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of turns (`conv_id`, `turn`, `role`, `text`) by `conv_id` and format them.

    The result has `conv_id`, `part`, `shared_turns`, the texts `prompt`, `chosen` and `rejected`,
    their `<text>_ids`, and `chosen_mask` and `rejected_mask`. Nothing is truncated: part 0 holds
    the first `turns_per_part` turns, and concatenating a column in `part` order gives its full
    value. A custom `tokenizer` must include the template's two special tokens.

    Turns are sorted by number (nulls last), then by role and text, and compared by role and text.
    A null role becomes "unknown" and a null text becomes empty. Duplicate rows count once, and rows
    with a null `conv_id` are dropped. Identical conversations have empty completions, and an
    unpaired conversation has an empty prompt. Other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    chosen = chosen.selectExpr(*columns, "true AS is_chosen")
    rejected = rejected.selectExpr(*columns, "false AS is_chosen")
    return format_rated_turns(
        chosen.union(rejected), template, tokenizer, turns_per_part
    )


def format_rated_turns(
    rated_turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: Encoding | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_preferences`, but for one table with both sides, flagged by `is_chosen`.

    Rows with a null `is_chosen` are dropped. When both sides of a pair are co-located, they are
    shuffled as one row, so the second copy of a shared turn compresses to almost nothing.
    """
    turns = _normalize_turns(rated_turns)
    long_sides = (
        turns.groupBy("conv_id", "is_chosen")
        .count()
        .filter(f"count > {turns_per_part}")
    )
    long_conv_ids = broadcast_if_small(long_sides.select("conv_id"))
    short_pairs = _pair_turns(
        turns.join(long_conv_ids, "conv_id", "left_anti").selectExpr("*", "0L AS part")
    )
    long_pairs = _split_long_conversations(
        turns.join(long_conv_ids, "conv_id", "left_semi"), turns_per_part
    )
    examples = short_pairs.unionByName(long_pairs).selectExpr(
        "conv_id",
        "part",
        "shared_turns",
        "slice(chosen, 1, shared_turns) AS prompt",
        "slice(chosen, shared_turns + 1, size(chosen)) AS chosen",
        "slice(rejected, shared_turns + 1, size(rejected)) AS rejected",
    )
    text_columns = [template.render(section).alias(section) for section in _SECTIONS]
    return (
        examples.withColumn(
            "tokens", _tokenize_sections(template, tokenizer or template.tokenizer())
        )
        .select("conv_id", "part", "shared_turns", *text_columns, "tokens.*")
        .drop("prompt_mask")
    )


def _normalize_turns(rated_turns: DataFrame) -> DataFrame:
    return rated_turns.filter(
        "conv_id IS NOT NULL AND is_chosen IS NOT NULL"
    ).selectExpr(
        "conv_id",
        "is_chosen",
        f"nvl(bigint(turn), {_NULL_TURN_SENTINEL}) AS turn",
        "struct(make_valid_utf8(nvl(role, 'unknown')) AS role,"
        " make_valid_utf8(nvl(text, '')) AS text) AS said",
    )


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's `chosen` and `rejected` turns, with `shared_turns` (common prefix length)."""
    side_aggs = [
        f"sort_array(collect_set(struct(turn, said)) FILTER (WHERE {condition})).said AS {side}"
        for side, condition in (("chosen", "is_chosen"), ("rejected", "NOT is_chosen"))
    ]
    matches_sql = "array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    parts = turns.groupBy("conv_id", "part").agg(*map(expr, side_aggs))
    return parts.selectExpr(
        "*", f"int(array_position({matches_sql}, false) - 1) AS shared_turns"
    )


def _split_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts and apply `_pair_turns` to them.

    `shared_turns` is 0 for all parts after the first one where the sides diverge. The split is by
    position, since turn numbers may have gaps, repeat or differ between the sides.
    """
    sides = OrderedGroups.in_ranges(
        turns.distinct(), ["conv_id", "is_chosen"], ["turn", "said"]
    )
    numbered = sides.with_running_sum("place", lit(1)).rows
    part_index = expr(f"(place - 1) div {turns_per_part}")
    parts = scratch_table(_pair_turns(numbered.withColumn("part", part_index)))
    first_divergence = (
        parts.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    return (
        parts.join(broadcast_if_small(first_divergence), "conv_id", "left")
        .withColumn("shared_turns", expr("if(part > fork, 0, shared_turns)"))
        .drop("fork")
    )


def _tokenize_sections(template: ChatTemplate, tokenizer: Encoding) -> Column:
    """Return a struct column with the token ids and loss mask of each section."""
    fields = [
        f"{name}_ids: array<int>, {name}_mask: array<tinyint>" for name in _SECTIONS
    ]

    @arrow_udf(f"struct<{', '.join(fields)}>")
    def encode(prompt: pa.Array, chosen: pa.Array, rejected: pa.Array) -> pa.Array:
        columns = {}
        for name, section in zip(_SECTIONS, (prompt, chosen, rejected)):
            ids, masks = zip(
                *(template.encode(turns.as_py(), tokenizer) for turns in section)
            )
            columns[f"{name}_ids"] = pa.array(ids, pa.list_(pa.int32()))
            columns[f"{name}_mask"] = pa.array(masks, pa.list_(pa.int8()))
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return encode(*_SECTIONS)
