"""Convert conversations into fine-tuning examples using only built-in Spark functions.

Each assistant turn becomes its own example: earlier turns are context, and only that reply is
trained on. A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent control token
injection, ``<|`` in a text is escaped as ``<\\|``, ``<\\|`` as ``<\\\\|``, and so on. Roles are
URL-encoded, which leaves typical role names unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.llm.columns import evaluate_once, sanitize_text
from filmkin.operators.ranking import with_group_position
from filmkin.operators.skew import HotKeys, find_hot_keys
from filmkin.workspace import spread

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column | str) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_examples(
    conversations_df: DataFrame, *, target_role: str = "assistant", page_turns: int = 32
) -> DataFrame:
    """Build one ``(conv_id, n_turns, text, loss_start, loss_end, is_last)`` example per reply.

    ``conversations_df`` has columns ``(conv_id, turn, role, text)``. The loss mask covers the
    zero-based code point range ``[loss_start, loss_end)`` of ``text``. The example flagged
    ``is_last`` contains the full conversation. If the conversation does not end with a reply, this
    is an extra example with an empty mask, so that no turn is lost.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.

    Output size is quadratic in conversation length, so conversations with more than ``page_turns``
    turns are split across tasks. No task collects more text than the longest example it writes.
    """
    turns_df = conversations_df.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        ).alias("turn"),
    )
    hot_keys = find_hot_keys(turns_df, ["conv_id"], page_turns)[0]
    short_df, long_df = hot_keys.split(turns_df, "conv_id")
    prefixes_df = short_df.groupBy("conv_id").agg(
        collect_sorted_structs("turn")["turn"].alias("turns"),
        F.lit(0).alias("n_context"),
        F.count("*").alias("n_all"),
    )
    if hot_keys:
        prefixes_df = prefixes_df.unionByName(
            _build_paged_prefixes(long_df, hot_keys, page_turns)
        )
    return _build_examples(prefixes_df, target_role)


def _build_paged_prefixes(
    turns_df: DataFrame, hot_keys: HotKeys, page_turns: int
) -> DataFrame:
    """Build the conversation prefix ending at each page of turns, with earlier pages as context."""
    pages_df = (
        with_group_position(turns_df, "conv_id", ["turn"], hot_keys)
        .withColumn("page", F.expr(f"(position - 1) DIV {page_turns}"))
        .groupBy("conv_id", F.col("group_size").alias("n_all"), "page")
        .agg(collect_sorted_structs("turn")["turn"].alias("turns"))
        .withColumn(
            "n_context",
            F.expr(f"explode(sequence(page * {page_turns}, n_all - 1, {page_turns}))"),
        )
    )
    return (
        spread(pages_df, "conv_id", "n_context")
        .groupBy("conv_id", "n_context", "n_all")
        .agg(F.flatten(collect_sorted_structs("page", "turns")["turns"]).alias("turns"))
    )


def _build_examples(prefixes_df: DataFrame, target_role: str) -> DataFrame:
    """Build the examples that end after the first ``n_context`` of each row's ``turns``."""

    def format_turn(turn: Column) -> Column:
        role = F.url_encode(turn["role"])
        text = escape(turn["text"])
        return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END))

    def build_example_metadata(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == target_role
        is_last = index + 1 == F.col("n_all")
        metadata = F.struct(
            (index + 1).alias("n_turns"),
            F.when(is_reply, F.length(escape(turn["text"])))
            .otherwise(0)
            .alias("n_trained"),
            is_last.alias("is_last"),
        )
        return F.when((index >= F.col("n_context")) & (is_reply | is_last), metadata)

    loss_end = F.length("text").cast("bigint") - len(TURN_END)
    return (
        prefixes_df.select(
            "conv_id",
            F.transform("turns", format_turn).alias("written"),
            F.array_compact(F.transform("turns", build_example_metadata)).alias(
                "endings"
            ),
        )
        .select("conv_id", "written", F.inline("endings"))
        .withColumn("text", F.concat_ws("", F.slice("written", 1, F.col("n_turns"))))
        .select(
            "conv_id",
            F.col("n_turns").cast("bigint"),
            "text",
            (loss_end - F.col("n_trained")).alias("loss_start"),
            loss_end.alias("loss_end"),
            "is_last",
        )
    )


def parse_turns(text: Column | str = "text") -> Column:
    """Parse a formatted example back into its original ``(role, text)`` turns."""

    def parse_turn(parts: Column) -> Column:
        role = F.url_decode(F.substr(parts[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(parts[1]).alias("text"))

    formatted_turns = F.array_remove(F.split(text, re.escape(TURN_END)), "")
    return F.transform(
        formatted_turns, lambda turn: evaluate_once(F.split(turn, "\n", 2), parse_turn)
    )


def extract_loss_text() -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substring("text", start + 1, end - start))


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline for each turn) come from
    the last example. ``loss_chars`` and ``loss_sha256`` cover all text in the loss masks, in order,
    and ``formatted_chars`` counts the code points of all examples. Other columns are ignored, and
    empty input produces empty output.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_df = examples_df.select(
        "conv_id",
        F.col("n_turns").alias("place"),
        F.when(F.col("is_last"), F.transform(parse_turns(), serialize_turn)).alias(
            "turns"
        ),
        extract_loss_text().alias("trained"),
        F.length("text").alias("n_chars"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join("turns", ""), 256)).alias("turns_sha256"),
        F.array_join(collect_sorted_structs("place", "trained")["trained"], "").alias(
            "trained"
        ),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
