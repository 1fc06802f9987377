"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. All but the last preserve the input columns, regardless of their names. Every stage handles empty
input and processes texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.llm.decontamination import drop_contaminated
from lodgewatch.llm.jaccard_join import drop_near_duplicates
from lodgewatch.llm.jobs import packing_manifest
from lodgewatch.llm.language import filter_by_language, train_language_model
from lodgewatch.llm.packing import pack_documents
from lodgewatch.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_secret_model,
)
from lodgewatch.scratch import new_scratch_path, temp_table_scope
from lodgewatch.session import session_builder
from lodgewatch.sources.tables import overwrite_table, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no single most likely labelled language.

    Rows without a `lang` label are classified too. If no row is labelled, every text containing a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest doc_id in each near-duplicate group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept; duplicates are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs, train_secret_model(generate_training_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 2048-token sequences. Return each chunk's position, checksum and token ids."""
    return packing_manifest(pack_documents(docs), "ids")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temp_table_scope(spark):
            docs = overwrite_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        session_builder("corpus-pipeline").getOrCreate(), arguments.data_dir
    ).write.parquet(arguments.output)
