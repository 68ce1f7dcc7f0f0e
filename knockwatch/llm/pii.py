"""Detect and mask PII using exact rules, plus a character-level tagger for what they miss.

The tagger scans every text in full. It adds credentials, obfuscated email addresses, IPv6
addresses, and phone and card numbers in other formats. Rule matches are always retained.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged, sizes_to_bounds, run_bounds
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    materialise_to_storage,
    rebatch_by_key,
)
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.pii_rules import (
    CUE_PATTERN,
    KINDS,
    Span,
    find_base_spans,
    sort_spans,
    is_plausible,
    find_secret_spans,
    insert_synthetic_value,
)
from knockwatch.llm.tagger import Tagger, fine_tune_tagger, encode_symbols, train_tagger

EXAMPLES_PER_SHARD = 8_000
TRAINING_STEPS = 400
_EXCERPT_CHARS = 60
_MAX_EXCERPTS_PER_TEXT = 500
_MIN_NEW_CHARS = 7

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def build_labelled_excerpts(
    docs: DataFrame, count: int = EXAMPLES_PER_SHARD
) -> DataFrame:
    """Build short training examples (``text``, ``spans``) from every distinct text in an unlabelled corpus.

    Excerpts around digits and around all rule matches are labelled by the rules. Randomly sampled excerpts
    without PII each get a synthetic value, often in a format that the rules do not cover. A small corpus
    yields more excerpts per text, to reach about ``count``.
    """
    excerpts_per_text = min(
        max(math.ceil(count / max(docs.count(), 1)), 2), _MAX_EXCERPTS_PER_TEXT
    )
    example_type = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

    def build_examples(texts: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(), pc.match_substring_regex(texts, CUE_PATTERN).to_pylist()
        )
        return pa.array(
            [
                _extract_excerpts(text, excerpts_per_text, has_cue)
                for text, has_cue in rows
            ],
            pa.list_(example_type),
        )

    examples = apply_text_udf(
        docs.sparkSession,
        build_examples,
        f"array<struct<text: string, spans: {_SPANS_SCHEMA}>>",
    )
    # Duplicate texts yield identical excerpts, so deduplicate after extraction to avoid shuffling full texts.
    deduplicated_df = docs.select(
        F.xxhash64(sanitise_text()), examples.alias("examples")
    ).distinct()
    # The arrays are never empty. inline_outer only stops Spark from evaluating the UDF twice to check that.
    return deduplicated_df.select(F.inline_outer("examples"))


def train_pii_tagger(
    examples: DataFrame,
    max_examples: int = EXAMPLES_PER_SHARD,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train the tagger on short examples (``text``, ``spans``), about ``max_examples`` at a time.

    An initial model is trained for ``steps`` steps on the first rows in hash order. If there are more rows,
    the full dataset is sharded, a copy of the model is fine-tuned on each shard, and their parameters are
    averaged (Zinkevich et al., 2010).

    Nulls in either column are treated as empty, spans with a null field are ignored, and out-of-bounds
    spans are clipped. A kind that is not in ``KINDS`` raises an error. Without examples, the tagger adds
    nothing to the rule matches.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isNotNull() & span.start.isNotNull() & (span.end > 0),
    )
    training_df = materialise_to_storage(
        examples.select(sanitise_text(), valid_spans.alias("spans"))
    )
    initial_sample = (
        training_df.orderBy(F.xxhash64("text"), F.xxhash64("spans"))
        .limit(max_examples)
        .toArrow()
    )
    tagger = train_tagger(
        *_tag_symbols(initial_sample),
        1 + len(KINDS),
        steps if len(initial_sample) else 0,
    )
    n_shards = math.ceil(training_df.count() / max_examples)
    return _refine_tagger(tagger, training_df, n_shards) if n_shards > 1 else tagger


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` struct column to ``docs``, replacing any existing column of that name.

    Its ``base`` field holds the rule matches, and ``spans`` also includes the tagger's. Each span has a ``kind``
    and ``start`` and ``end`` offsets in code points. Spans are sorted by start, then kind; different kinds may overlap.

    Detection uses the full ``text`` only, so duplicate rows get the same spans and other columns may be null.
    A null or empty text has no spans, and empty input gives an empty result.
    """
    result_type = pa.struct({"base": _SPANS_TYPE, "spans": _SPANS_TYPE})

    def detect_pii(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, tagger)
        return pa.array(
            [spans_by_row.get(row, ([], [])) for row in range(len(texts))], result_type
        )

    return docs.withColumn(
        "personal_data",
        apply_text_udf(
            docs.sparkSession,
            detect_pii,
            f"base {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
        ),
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span detected by :func:`with_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null texts and other columns are unchanged.
    """

    def mask_pii(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, tagger)
        masked_texts = [
            (
                _mask_spans(texts[row].as_py(), spans_by_row[row][1])
                if row in spans_by_row
                else None
            )
            for row in range(len(texts))
        ]
        return pa.array(masked_texts, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(apply_text_udf(docs.sparkSession, mask_pii, "string"), "text"),
    )


def _refine_tagger(tagger: Tagger, examples: DataFrame, n_shards: int) -> Tagger:
    """Fine-tune ``tagger`` per shard of the deduplicated ``examples`` and average the parameters, weighted by shard size."""

    def fine_tune_shards(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "share"):
            for start, end in pairwise(run_bounds(table["share"].to_numpy()).tolist()):
                params = np.concatenate(
                    fine_tune_tagger(tagger, *_tag_symbols(table[start:end])),
                    None,
                    dtype=float,
                )
                shard_sizes = np.full(len(params), end - start)
                yield pa.record_batch(
                    {
                        "place": np.arange(len(params)),
                        "value": params,
                        "size": shard_sizes,
                    }
                )

    example_hash = F.xxhash64("text", "spans")
    sharded_df = examples.distinct().withColumn(
        "share", F.pmod(example_hash, F.lit(n_shards))
    )
    sharded_df = sharded_df.repartition(n_shards, "share").sortWithinPartitions(
        "share", example_hash
    )
    shard_params_df = map_batches(
        sharded_df, fine_tune_shards, "place long, value double, size long"
    )
    mean_params_df = shard_params_df.groupBy("place").agg(
        (F.sum(F.col("value") * F.col("size")) / F.sum("size")).alias("value")
    )
    mean_params = (
        mean_params_df.toArrow().sort_by("place")["value"].to_numpy().astype(np.float32)
    )
    param_arrays = np.split(
        mean_params, sizes_to_bounds([param.size for param in tagger])[1:-1]
    )
    return Tagger(
        *(
            param.reshape(original.shape)
            for param, original in zip(param_arrays, tagger)
        )
    )


def _tag_symbols(examples: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Encode each ``text`` as symbols and derive a tag for each symbol from ``spans``."""
    symbols = encode_symbols(examples["text"].combine_chunks())
    tags = np.zeros(len(symbols.values), np.uint8)
    for start, end, spans in zip(
        symbols.bounds, symbols.bounds[1:], examples["spans"].to_pylist()
    ):
        for span in spans or ():
            if span["kind"] not in KINDS:
                raise ValueError(f"The kind {span['kind']!r} is not one of {KINDS}")
            tags[start:end][max(span["start"], 0) : span["end"]] = 1 + KINDS.index(
                span["kind"]
            )
    return symbols, tags


def _find_spans(
    texts: pa.Array, tagger: Tagger
) -> dict[int, tuple[list[Span], list[Span]]]:
    """Map each row index to (base spans, all spans), omitting rows without spans."""
    # Every base pattern needs a digit or an at sign.
    candidates_by_row = {
        row: []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
    }
    for row, tag, start, end in tagger.spans(texts):
        candidates_by_row.setdefault(row, []).append(Span(KINDS[tag - 1], start, end))

    spans_by_row = {}
    for row, candidates in candidates_by_row.items():
        text = texts[row].as_py()
        base_spans = find_base_spans(text)
        adds_coverage = _make_new_coverage_filter(base_spans, len(text))
        tagger_spans = [
            span
            for span in candidates
            if adds_coverage(span)
            and is_plausible(span.kind, text[span.start : span.end])
        ]
        if base_spans or tagger_spans:
            spans_by_row[row] = base_spans, sort_spans(base_spans + tagger_spans)
    return spans_by_row


def _make_new_coverage_filter(
    base_spans: list[Span], length: int
) -> Callable[[Span], bool]:
    uncovered = np.ones(length, bool)
    for span in base_spans:
        uncovered[span.start : span.end] = False
    return lambda span: uncovered[span.start : span.end].sum() >= _MIN_NEW_CHARS


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_excerpts(
    text: str, count: int, has_cue: bool
) -> list[tuple[str, list[Span]]]:
    rng = Random(text)
    spans = find_base_spans(text) + find_secret_spans(text) if has_cue else []
    span_ids_by_block = defaultdict(list)
    for span_id, span in enumerate(spans):
        for block in _blocks(span.start, span.end):
            span_ids_by_block[block].append(span_id)

    def build_excerpt(start: int, end: int) -> tuple[str, list[Span]]:
        candidates = [
            spans[span_id]
            for span_id in sorted(
                {i for block in _blocks(start, end) for i in span_ids_by_block[block]}
            )
        ]
        overlapping = [
            span for span in candidates if span.start < end and span.end > start
        ]
        return text[start:end], [
            Span(kind, max(span_start, start) - start, min(span_end, end) - start)
            for kind, span_start, span_end in overlapping
        ]

    cue_offsets = (
        [match.start() for match in re.finditer(r"[0-9@]\S*", text)] if has_cue else []
    )
    sampled_offsets = rng.sample(cue_offsets, min(count, len(cue_offsets)))
    uncovered_offsets = [
        span_start
        for _, span_start, span_end in spans
        if not any(
            span_end - _EXCERPT_CHARS <= offset <= span_start + _EXCERPT_CHARS
            for offset in sampled_offsets
        )
    ]
    examples = [
        build_excerpt(max(offset - _EXCERPT_CHARS, 0), offset + _EXCERPT_CHARS)
        for offset in sampled_offsets + uncovered_offsets
    ]
    for _ in range(count):
        start = rng.randint(0, max(len(text) - _EXCERPT_CHARS, 0))
        excerpt, excerpt_spans = build_excerpt(start, start + _EXCERPT_CHARS)
        examples.append(
            (excerpt, excerpt_spans)
            if excerpt_spans
            else insert_synthetic_value(excerpt, rng)
        )
    return examples


def _blocks(start: int, end: int) -> range:
    return range(start // _EXCERPT_CHARS, end // _EXCERPT_CHARS + 1)
