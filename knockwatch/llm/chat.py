"""Render conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.llm.batches import materialise_to_storage
from knockwatch.llm.expressions import let, sanitise_text
from knockwatch.operators import scan
from knockwatch.operators.joins import skew_join, broadcast_if_small

SEGMENT_TURNS = 1 << 16
SEGMENT_BYTES = 8 << 20
_TURNS_PER_FOLD = 16
_RUNS_SCHEMA = "array<struct<opens: boolean, role: string, texts: array<string>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, the role, ``body``, the turns joined by ``separator``, then ``closing``.

    These four delimiters and the ``reserved`` strings are control strings. Inside a text or role, each is
    escaped by inserting a backslash after its first character, even if backslashes are already there. A control
    string must not contain a backslash or, after its first character, a character that starts any control string.
    """

    opening: str = "<s>"
    body: str = "[TEXT]"
    separator: str = "[MORE]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError("These control strings cannot be escaped reversibly")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return self.opening, self.body, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``, leaving everything else unchanged."""
        return F.regexp_replace(text, f"({self._first_characters()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the formatted ``text``, ``n_messages`` and ``loss_spans`` for each ``conv_id`` and ``segment``.

    Consecutive turns with the same role are merged into one message. A loss span covers the escaped text
    of one turn of the trained role, as zero-based code point offsets with an exclusive end.

    A conversation within the size limits is returned as segment 0 with ``is_whole`` set. Larger ones are
    split at turn boundaries into segments of at most ``segment_turns`` turns and about ``segment_bytes``,
    which are formatted in parallel. This bounds the size of every collected group. Each segment is a
    complete text, and no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as
    empty, texts are never truncated, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Extra columns are ignored, and empty input produces an empty result.
    """
    min_turn_bytes = max(segment_bytes // segment_turns, 1)
    capacity = min_turn_bytes * segment_turns
    turn_bytes = F.greatest(
        F.octet_length("role") + F.octet_length("text"), F.lit(min_turn_bytes)
    )
    df = turns.select("conv_id", "turn", sanitise_text("role"), sanitise_text())
    # Serialise the id as JSON to get a null-safe join key.
    join_key = F.to_json(F.array("conv_id"))
    df = df.withColumns({"conversation": join_key, "room": turn_bytes})
    sizes = df.groupBy("conv_id").agg(F.sum("room").alias("room"))
    oversized_keys = materialise_to_storage(
        sizes.where(F.col("room") > capacity).select(join_key.alias("conversation"))
    )

    def format_unsegmented(df: DataFrame) -> DataFrame:
        segment_columns = {"segment": F.lit(0).cast("long"), "is_whole": F.lit(True)}
        return _format_turns(df, ["conv_id"], template).withColumns(segment_columns)

    if not (oversized_count := oversized_keys.count()):
        return format_unsegmented(df)
    oversized_keys = broadcast_if_small(oversized_keys, oversized_count)
    regular, oversized = (
        skew_join(df, oversized_keys, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    segments = materialise_to_storage(
        _format_turns(
            _with_segment(oversized, capacity), ["conv_id", "segment"], template
        )
    )
    return format_unsegmented(regular).unionByName(
        segments.withColumn("is_whole", F.lit(False))
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_message(parts: Column) -> Column:
        role = template.unescape(F.substr(parts[0], F.lit(len(template.opening) + 1)))
        texts = F.split(parts[1], re.escape(template.separator))
        return F.transform(
            texts,
            lambda escaped: F.struct(
                role.alias("role"), template.unescape(escaped).alias("text")
            ),
        )

    messages = F.array_remove(F.split(text, re.escape(template.closing)), "")
    return F.flatten(
        F.transform(
            messages,
            lambda message: let(
                F.split(message, re.escape(template.body)), parse_message
            ),
        )
    )


def extract_masked_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode one extra leading character so that an initial U+FEFF is not read as a byte order mark.
        span_bytes = F.substr(
            utf32,
            (4 * span.start - 3).cast("int"),
            (4 * (span.end - span.start + 1)).cast("int"),
        )
        return template.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _with_segment(df: DataFrame, capacity: int) -> DataFrame:
    """Assign segments from a prefix sum of turn sizes (``room``), computed within and then across range partitions."""
    partitioned = materialise_to_storage(
        df.repartitionByRange("conv_id", *_turn_order()).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_bytes = scan.total(F.col("room"))
    prefix_sums = scan.with_prefix_aggregates(
        partitioned,
        ["conversation"],
        F.col("range"),
        _turn_order(),
        taken=preceding_bytes,
    )
    return prefix_sums.withColumn("segment", F.expr(f"taken div {capacity}"))


def _format_turns(df: DataFrame, keys: list[str], template: ChatTemplate) -> DataFrame:
    """Group the escaped turns by ``keys``, then sort, merge and concatenate each group."""
    turn_window = Window.partitionBy(*keys).orderBy(*_turn_order())
    df = df.withColumn(
        "opens", ~F.col("role").eqNullSafe(F.lag("role").over(turn_window))
    )
    df = df.withColumns(
        {
            "speaker": template.escape(F.col("role")),
            "said": template.escape(F.col("text")),
        }
    )
    header_length = len(template.closing + template.opening + template.body) + F.length(
        "speaker"
    )
    rendered_length = F.when(F.col("opens"), header_length).otherwise(
        len(template.separator)
    ) + F.length("said")
    end = F.sum(rendered_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.closing)
    escaped = F.struct(
        "end", "opens", F.col("speaker").alias("role"), F.col("said").alias("text")
    )
    conversations = (
        df.withColumn("end", end)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(escaped)).alias("turns"))
    )

    def render_run(run: Column, index: Column) -> Column:
        opening = F.when(index > 0, template.closing + template.opening).otherwise(
            template.opening
        )
        prefix = F.when(
            run.opens, F.concat(opening, run.role, F.lit(template.body))
        ).otherwise(template.separator)
        return F.concat(prefix, F.array_join(run.texts, template.separator))

    def build_loss_span(turn: Column) -> Column:
        return F.struct(
            (turn.end - F.length(turn.text)).alias("start"), turn.end.alias("end")
        )

    trained_turns = F.filter("turns", lambda turn: turn.role == template.trained_role)
    return conversations.withColumn(
        "runs", _merge_adjacent_turns(F.col("turns"))
    ).select(
        *keys,
        F.concat(
            F.array_join(F.transform("runs", render_run), ""), F.lit(template.closing)
        ).alias("text"),
        F.size(F.filter("runs", lambda run: run.opens))
        .cast("long")
        .alias("n_messages"),
        F.transform(trained_turns, build_loss_span).alias("loss_spans"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into runs, each holding a ``role`` and its ``texts``.

    An array aggregate copies its accumulator at every step, so turns are folded in small chunks to keep the
    cost linear. A run ``opens`` a message unless it continues the last run of the previous chunk.
    """

    def merge_turn(runs: Column, turn: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        extended_run = last_run.withField(
            "texts", F.array_append(last_run.texts, turn.text)
        )
        new_run = F.struct(
            turn.opens.alias("opens"),
            turn.role.alias("role"),
            F.array(turn.text).alias("texts"),
        )
        updated_runs = F.array_append(F.slice(runs, 1, F.size(runs) - 1), extended_run)
        return F.when(last_run.role == turn.role, updated_runs).otherwise(
            F.array_append(runs, new_run)
        )

    def fold_chunk(start: Column) -> Column:
        return F.aggregate(
            F.slice(turns, start, _TURNS_PER_FOLD),
            F.array().cast(_RUNS_SCHEMA),
            merge_turn,
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(turns), F.lit(_TURNS_PER_FOLD)), fold_chunk
        )
    )
