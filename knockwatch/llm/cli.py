"""Command-line interface for the corpus operators. Each command writes its operator's full output."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knockwatch.llm import chat, pii, queries, substrings
from knockwatch.session import create_session, scratch_space


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss spans."""
    return chat.format_conversations(
        queries.read_table(spark, data_dir, "conversations")
    )


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask personal data (PII) in each document."""
    docs = queries.read_table(spark, data_dir, "documents")
    return pii.mask_personal_data(
        docs, pii.train_pii_tagger(pii.build_labelled_excerpts(docs))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report the removed spans."""
    return substrings.remove_repeated_passages(
        queries.read_table(spark, data_dir, "documents")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids using the vocabulary in TOKENIZER_DIR."""
    return queries.tokenize_documents(queries.read_table(spark, data_dir, "documents"))


COMMANDS = (
    queries.simhash_groups,
    queries.language_model_scores,
    formatted_chats,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.quality_verdicts,
    token_ids,
    queries.personal_data_spans,
    masked_documents,
    texts_without_repeats,
    queries.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="knockwatch.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    with scratch_space(spark):
        args.query(spark, args.data).write.parquet(args.output)
