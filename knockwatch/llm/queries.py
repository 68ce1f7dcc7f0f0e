"""Predefined queries that run each operator with its production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm import (
    bpe,
    chat,
    decontamination,
    language_id,
    language_model,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
)
from knockwatch.llm.digests import digest_parts
from knockwatch.llm.expressions import held_out
from knockwatch.llm.pii_rules import BASE_KINDS
from knockwatch.sources.inputs import input_path

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
VOCABULARY_FILE = "word_bpe_49k.json"

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(input_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood with a byte-level model and a word baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.where(~held_out(LANGUAGE_MODEL_FOLDS))
    scores = language_model.score_texts(
        docs,
        language_model.train_trie(train_docs),
        language_model.count_words(train_docs),
    )
    return _with_fold(scores, LANGUAGE_MODEL_FOLDS)


def compute_chat_digests(
    turns: DataFrame, segment_turns: int = chat.SEGMENT_TURNS
) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from the output.

    Returns one row per conversation, even if it was formatted in multiple segments.
    """
    parsed = chat.format_conversations(turns, segment_turns=segment_turns).select(
        "*",
        chat.parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            chat.extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    columns = [
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.col("trained").alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_messages",
    ]
    digest_cols = ["turns_sha256", "loss_sha256"]
    unsegmented = (
        parsed.where("is_whole")
        .select(*columns)
        .withColumns({name: _sha256(name) for name in digest_cols})
    )
    segmented = parsed.where("NOT is_whole").select(*columns, "segment")
    return (
        unsegmented
        if segmented.isEmpty()
        else unsegmented.unionByName(
            digest_parts(segmented, "conv_id", "segment", digest_cols)
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, holding out a quarter of the labels for evaluation."""
    return toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out(CLASSIFIER_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.with_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule results and outlier check for its language and source."""
    results = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count and a digest of the decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    encoded = bpe.encode_documents(docs, vocab_path, round_trip=True)
    return encoded.select(
        "doc_id", n_tokens, "token_ids", _sha256("decoded").alias("decoded_sha256")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ids_digest = _sha256(
        F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    ).alias("ids_sha256")
    return tokenize_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", ids_digest, "decoded_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    tagged = pii.with_personal_data(
        docs, pii.train_pii_tagger(pii.build_labelled_excerpts(docs))
    )
    base_spans = F.col("personal_data.base")
    all_spans = F.col("personal_data.spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = _sha256(format_spans(base_spans)).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(all_spans).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.train_language_profiles(
        docs.where(~held_out(CLASSIFIER_FOLDS))
    )
    return _with_fold(language_id.identify_languages(docs, profiles), CLASSIFIER_FOLDS)


def _with_fold(df: DataFrame, n_folds: int) -> DataFrame:
    return df.select("doc_id", held_out(n_folds), *df.drop("doc_id").columns)


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
