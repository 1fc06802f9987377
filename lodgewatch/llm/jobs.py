"""Jobs that run each operator over a full table in a data directory, replacing large outputs with digests."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgewatch.llm.batches import split_text_batches
from lodgewatch.llm.chat import build_chat_windows
from lodgewatch.llm.chat_template import parse_turns, unescape
from lodgewatch.llm.decontamination import contamination_report
from lodgewatch.llm.html_text import main_text
from lodgewatch.llm.jaccard_join import JaccardJoin
from lodgewatch.llm.language import train_language_model
from lodgewatch.llm.packing import pack_documents
from lodgewatch.llm.repeats import remove_repeats
from lodgewatch.llm.secret_scan import (
    PATTERNS,
    generate_training_samples,
    train_secret_model,
)
from lodgewatch.llm.toxicity import train_toxicity_model
from lodgewatch.llm.vector_search import build_approximation_file, to_fixed_point, top_k
from lodgewatch.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7

_CHAT_DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


def held_out() -> Column:
    """Return a predicate selecting the third of the documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text and its character count."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    scored_docs = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        model.score("text")["score"].alias("score"),
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and return digests of their turns and loss-span text.

    A digest must be computed sequentially, so one task reads each conversation, keeping only a few windows in memory.
    """
    windows = (
        build_chat_windows(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return windows.mapInArrow(
        _digest_conversations, from_arrow_schema(pa.schema(_CHAT_DIGEST_TYPE))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts per pattern, a digest of those matches, and all pattern and model spans."""
    docs = read_table(spark, data_dir, "documents")
    model = train_secret_model(generate_training_samples(docs))
    detections = docs.select(
        "doc_id", model.spans("text", whole_matches=True).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    predictions = docs.select(
        "doc_id", held_out().alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their count and coverage."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    return top_k(
        build_approximation_file(vectors),
        vectors.where(F.col("vec_id") % 100 == 0),
        k=10,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    return packing_manifest(pack_documents(read_table(spark, data_dir, "documents")))


def packing_manifest(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed chunk's position and token ID checksum, followed by any `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = (
        window for batch in split_text_batches(batches) for window in batch.to_pylist()
    )
    digests = (
        (conv_id, *_digest_windows(conv_windows))
        for conv_id, conv_windows in groupby(
            windows, key=lambda window: window["conv_id"]
        )
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHAT_DIGEST_TYPE))


def _digest_windows(windows: Iterable[dict]) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        n_windows += 1
        formatted_chars += len(window["text"])
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_chars += len(target)
            loss_hash.update(target.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
