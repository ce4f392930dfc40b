"""Preprocess raw documents into token ids for model training.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
output of the previous stage. All stages except the last preserve the input columns.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length

from tallyhouse import filesystem
from tallyhouse.llm import (
    decontamination,
    personal_data,
    pieces,
    simhash,
    tables,
    toxicity,
)
from tallyhouse.llm.columns import filter_docs
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import build_session, configure


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Null text is scored as empty."""
    model = toxicity.train(
        tables.read_documents(spark, sf_dir), tables.read_labels(spark, sf_dir)
    )
    return filter_docs(
        docs, lambda df: toxicity.score_toxicity(df, model), col("predicted") == 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null and empty texts are kept."""
    benchmark = tables.read_benchmark(spark, sf_dir)
    return filter_docs(
        docs,
        lambda df: decontamination.find_contamination(df, benchmark),
        ~col("contaminated"),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` if present. No rows are dropped, and null texts remain null."""
    redacted = personal_data.redact(docs, personal_data.default_model(configure(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled, lossless tokenization ``piece_ids`` and its length ``n_pieces``. Both are null for null text."""
    encoded = pieces.encode(docs, pieces.load_vocabulary())
    return encoded.withColumn("n_pieces", array_size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage.

    Each stage writes to ``out_dir/<stage>``; ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    Output is moved into place only once complete, so rerunning with the same ``out_dir`` resumes an interrupted run.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        if not filesystem.exists(spark, stage_dir):
            temp_dir = f"{out_dir}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_dir)
            filesystem.move(spark, temp_dir, stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and encode a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.out_dir)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(f'{args.out_dir}/{name}').count()} documents"
        )


if __name__ == "__main__":
    main()
