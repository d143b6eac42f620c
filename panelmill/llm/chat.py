"""Build training examples from multi-party conversations by rotating the assistant role.

A conversation is rendered once per participant, with that participant as the assistant and everyone else as a named
user. The loss mask covers only the assistant's messages, so each participant's turn is trained on exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelmill.llm.texts import SPANS_TYPE
from panelmill.operators.joins import join_null_safe
from panelmill.operators.ordered import number_rows
from panelmill.sources.scratch import materialize

_TURN_COLUMNS = ["turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: opening token, role header, newline, message content, closing token, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_name: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape special tokens by inserting a space, so that text cannot inject a turn as another speaker."""
        for token in (self.opening, self.closing):
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text

    def head(self, speaker: Column, assistant: Column) -> Column:
        """Render the opening token and role header that precede the message content."""
        name = coalesce(
            self.defused(regexp_replace(speaker, r"\s", "_")), lit(self.unknown_name)
        )
        role = when(speaker == assistant, "assistant").when(
            speaker == self.system_speaker, "system"
        )
        return concat(
            lit(self.opening),
            role.otherwise(concat(lit("user name="), name)),
            lit("\n"),
        )

    def body(self, text: Column) -> Column:
        """Render the message content and the closing token, which the model must also learn to generate."""
        return concat(self.defused(text), lit(self.closing))


def _segment_turns(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` of each segment. Only multi-segment conversations need row numbering."""
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > segment_turns)
        .select("conv_id")
    )
    segmented_df = turns.withColumn("segment", lit(0).cast("bigint"))
    if not long_conv_ids.isEmpty():
        numbered_df = number_rows(
            join_null_safe(turns, long_conv_ids, "conv_id", "semi"),
            "conv_id",
            _TURN_COLUMNS,
        )
        split_df = numbered_df.select(
            *turns.columns,
            floor((col("position") - 1) / segment_turns).alias("segment"),
        )
        segmented_df = join_null_safe(
            segmented_df, long_conv_ids, "conv_id", "anti"
        ).unionByName(split_df)
    sorted_turns = sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns")
    return segmented_df.groupBy("conv_id", "segment").agg(sorted_turns)


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        new_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("at"),
            when(message["own"], new_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial_state = struct(
        lit(0).cast("bigint").alias("at"), array().cast(SPANS_TYPE).alias("spans")
    )
    return aggregate(messages, initial_state, accumulate_spans)["spans"]


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    segment_turns: int = 512,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render conversations once per participant, from ``conv_id``, ``turn``, speaker and ``text`` columns.

    Each output row has ``conv_id``, ``segment``, the speaker acting as ``assistant``, ``n_turns``, the rendered
    ``text`` and its loss mask: ``loss_spans``, the zero-based, end-exclusive code point ranges of the assistant's turns.

    Conversations longer than ``segment_turns`` turns are split into segments to limit memory use per task. A segment is
    rendered only for its own speakers, since anyone else's mask would be empty. The system speaker and null speakers
    are not participants; null speakers appear as an unknown user. A segment with no participants is rendered once, with
    a null assistant and an empty mask.

    Null texts are treated as empty, and long texts are not truncated. Turns are sorted by turn number (nulls first),
    speaker and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    message_cols = col(speaker).cast("string").alias("speaker"), coalesce(
        "text", lit("")
    ).alias("text")
    segments_df = _segment_turns(
        turns.select("conv_id", "turn", *message_cols), segment_turns
    )
    participants = array_distinct(
        F.filter("turns.speaker", lambda name: name != template.system_speaker)
    )

    def render_message(turn: Column) -> Column:
        is_assistant = (turn["speaker"] == col("assistant")).alias("own")
        header = template.head(turn["speaker"], col("assistant"))
        return struct(
            is_assistant,
            header.alias("head"),
            template.body(turn["text"]).alias("body"),
        )

    per_assistant_df = segments_df.withColumn("assistant", explode_outer(participants))
    rendered_turns = transform(
        "messages", lambda message: concat(message["head"], message["body"], lit("\n"))
    )
    return per_assistant_df.withColumn(
        "messages", transform("turns", render_message)
    ).select(
        "conv_id",
        "segment",
        "assistant",
        size("messages").alias("n_turns"),
        array_join(rendered_turns, "").alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )
