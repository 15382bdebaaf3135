"""Chat formatting with perspective rotation: each dialogue is rendered with every participant as the assistant."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.numbers import floor_div
from gaugelake.llm import arrays
from gaugelake.llm.corpus import limit_batch_bytes, text_or_empty
from gaugelake.llm.tokenizing import ENCODE_BATCH_BYTES, build_worker_encoder
from gaugelake.operators.relational import with_columns_no_pushdown, join_aggregate
from gaugelake.sources.scratch import materialize

TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Message start and end markers, and the names reserved for the system and unknown speakers."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker_col`` column. The result has ``conv_id``, ``part``,
    ``perspective``, ``messages`` (``role``, ``name``, ``turn`` and offsets into the text), the rendered ``text``
    and ``loss_spans``: the half-open code point ranges to train on, covering the assistant's content and end
    markers. System messages keep their role and are always excluded from the loss.

    - Messages are ordered by ``turn`` (nulls last), then by speaker and text. Duplicate rows are removed.
    - Null text is treated as empty, and a null or blank speaker becomes ``template.unknown_speaker``. Rows with a
      null ``conv_id`` are dropped, and a dialogue with only system messages produces no output.
    - Markers inside a text or name are escaped with a space to prevent message injection.
    - To bound row size without truncation, a long dialogue starts a new ``part`` every ``turns_per_part``
      messages, regardless of their turn numbers. Parts are numbered from 0.
    - Every participant gets every part, with empty ``loss_spans`` where they have no messages. Concatenating a
      perspective's texts in ``part`` order gives exactly the unsplit rendering, so later parts don't repeat the
      system prompt.
    """
    name = F.trim(F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " "))
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long"),
        _escape_markers(
            F.coalesce(F.nullif(name, F.lit("")), F.lit(template.unknown_speaker)),
            template,
        ).alias("name"),
        _escape_markers(text_or_empty(), template).alias("content"),
    )
    speakers = _find_long_dialogue_speakers(messages, turns_per_part)
    unsplit = _collect_messages(
        messages.join(speakers, "conv_id", "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = _collect_messages(
        _assign_parts(messages.join(speakers, "conv_id", "left_semi"), turns_per_part)
    )
    perspectives = unsplit.withColumn(
        "perspective", F.explode(F.array_distinct("lines.name"))
    ).unionByName(
        parts.join(speakers.withColumnRenamed("name", "perspective"), "conv_id")
    )
    return _render(
        perspectives.filter(F.col("perspective") != template.system_speaker), template
    )


def with_token_masks(rendered: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``input_ids`` and a boolean ``loss_mask`` of the same length.

    Segments inside and outside ``loss_spans`` are tokenized separately, so no token crosses a span boundary.
    """
    df = rendered.drop("input_ids", "loss_mask")
    encoder = build_worker_encoder(rendered.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, max_bytes=ENCODE_BATCH_BYTES):
            segments, segment_counts = _stretches(batch["text"], batch["loss_spans"])
            token_ids, offsets = encoder.value.encode(segments)
            mask = np.repeat(
                arrays.concat_ranges(0, segment_counts) % 2 == 1, np.diff(offsets)
            )
            row_offsets = offsets[arrays.lengths_to_offsets(segment_counts)]
            batch = batch.append_column(
                "input_ids", arrays.as_lists(token_ids, row_offsets)
            )
            yield batch.append_column("loss_mask", arrays.as_lists(mask, row_offsets))

    token_schema = StructType.fromDDL("input_ids array<int>, loss_mask array<boolean>")
    return df.mapInArrow(encode_batches, StructType([*df.schema, *token_schema]))


def _stretches(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at their spans' code point boundaries, returning zero-copy segments and the count per text."""
    data, offsets = arrays.flat_bytes(texts)
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    boundary_counts = 2 * arrays.list_lengths(spans)
    boundaries = np.column_stack(
        [bound.to_numpy() for bound in spans.flatten().flatten()]
    ).ravel()
    split_offsets = char_to_byte[
        boundaries
        + np.repeat(np.searchsorted(char_to_byte, offsets[:-1]), boundary_counts)
    ]
    return (
        arrays.as_binary(data, np.sort(np.concatenate((offsets, split_offsets)))).cast(
            pa.string()
        ),
        boundary_counts + 1,
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _find_long_dialogue_speakers(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id`` and ``name`` for dialogues that may need multiple parts, without reading the text.

    Shorter dialogues always fit in part 0, so they can skip message numbering.
    """
    counts = messages.groupBy("conv_id", "name").count()
    with_totals = counts.withColumn(
        "rows", F.sum("count").over(Window.partitionBy("conv_id"))
    )
    return materialize(
        with_totals.filter(F.col("rows") > turns_per_part).select("conv_id", "name"),
        "long-dialogues",
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate messages and assign each a ``part`` based on its position in the dialogue.

    Turn ranges are sorted independently and offset by their cumulative row counts, so a long dialogue is
    distributed across many tasks.
    """
    turn_range = F.struct(
        F.isnull("turn").alias("unnumbered"),
        floor_div("turn", turns_per_part).alias("number"),
    )
    deduplicated = messages.distinct().withColumn("turn_range", turn_range)
    keys = ["conv_id", "turn_range"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("turn_range")
    ) - F.col("count")
    range_offsets = (
        deduplicated.groupBy(*keys)
        .count()
        .select(*keys, preceding_count.alias("earlier"))
    )
    position = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy(*keys).orderBy("turn", "name", "content")
        )
        - 1
    )
    numbered = join_aggregate(deduplicated, range_offsets, keys).withColumn(
        "position", position
    )
    return numbered.withColumn("part", floor_div("position", turns_per_part))


def _collect_messages(messages: DataFrame) -> DataFrame:
    message = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "name", "content")
    return messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(message)).alias("lines")
    )


def _render(df: DataFrame, template: ChatTemplate) -> DataFrame:
    def get_role(msg: Column) -> Column:
        is_system = msg["name"] == template.system_speaker
        is_assistant = msg["name"] == F.col("perspective")
        return (
            F.when(is_system, "system")
            .when(is_assistant, "assistant")
            .otherwise("user")
        )

    def format_message(msg: Column) -> Column:
        header = F.when(
            get_role(msg) == "user", F.concat(F.lit("user name="), msg["name"])
        ).otherwise(get_role(msg))
        return F.concat(
            F.lit(template.start),
            header,
            F.lit("\n"),
            msg["content"],
            F.lit(f"{template.end}\n"),
        )

    def append_end_offset(offsets: Column, block: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(block))

    def build_metadata(msg: Column, index: Column) -> Column:
        end = F.col("ends")[index + 1] - 1
        start = end - len(template.end) - F.length(msg["content"])
        fields = (
            get_role(msg).alias("role"),
            msg["name"].alias("name"),
            msg["turn"].alias("turn"),
        )
        return F.struct(*fields, start.alias("start"), end.alias("end"))

    df = with_columns_no_pushdown(df, blocks=F.transform("lines", format_message))
    df = with_columns_no_pushdown(
        df,
        ends=F.aggregate("blocks", F.lit([0]).cast("array<long>"), append_end_offset),
    )
    df = with_columns_no_pushdown(df, messages=F.transform("lines", build_metadata))
    assistant_messages = F.filter("messages", lambda msg: msg["role"] == "assistant")
    spans = F.transform(
        assistant_messages,
        lambda msg: F.struct(msg["start"].alias("start"), msg["end"].alias("end")),
    )
    text = F.array_join("blocks", "").alias("text")
    return df.select(
        "conv_id", "part", "perspective", "messages", text, spans.alias("loss_spans")
    )
