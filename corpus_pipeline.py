"""Convert raw documents to training tokens: filter toxicity, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory of the auxiliary tables. Stage
outputs are written to Parquet and read back, so executor loss never triggers recomputation of an earlier stage.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm import decontamination, pii, queries, simhash, toxicity
from knockwatch.llm.batches import materialise_to_storage
from knockwatch.session import create_session, scratch_space
from knockwatch.sources.folders import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null and empty texts are retained."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``. Rows with null text keep their original ``n_chars``."""
    masked = pii.mask_personal_data(
        docs, pii.train_pii_tagger(pii.build_labelled_excerpts(docs))
    )
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and a hash of the decoded text. Null text yields no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_storage(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``output/<name>`` and skip completed stages.

    An interrupted run resumes after its last completed stage, so checkpoints in ``output`` must be from the same input.
    Each checkpoint is committed by a rename once fully written. Nothing in ``output`` is overwritten or deleted.
    """
    output_dir = Folder(spark, output)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.child(name).exists():
            staging_name = f"_pending-{uuid.uuid4().hex}"
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    output_dir.child(staging_name).location
                )
            output_dir.rename(staging_name, name)
        docs = spark.read.parquet(output_dir.child(name).location)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; finished stages are skipped",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    run_with_checkpoints(spark, args.data, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
