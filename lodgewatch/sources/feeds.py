"""Validate and parse feed files supplied as binary columns or streams.

Spark's CSV reader expects files and cannot reject an individual file as a whole, so it is bypassed. A small Python
helper decompresses each file and splits it into blocks at record boundaries. Spark distributes the blocks across
the cluster and does all the parsing, so a large file is not bottlenecked on a single task.
"""

import codecs
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgewatch.functions import csv_text
from lodgewatch.schemas import FEED_COLUMNS
from lodgewatch.scratch import materialize

FEED_FILE_SCHEMA = "file_id bigint, dataset string, url string, fetched_at timestamp_ntz, status_code int, content binary"

# A download is treated as gzip if this pattern matches anywhere in its URL.
GZIP_URL_PATTERN = r"/\w.*gz"
HTTP_OK = 200
BLOCK_BYTES = 256 * 1024
BATCH_BYTES = 16 * 1024 * 1024
# Approximate memory overhead per row, excluding its block.
ROW_BYTES = 1024

_COMPLETE_RECORDS_PATTERN = re.compile(
    rf'(?:(?:[^"\n]++|{csv_text.QUOTED_VALUE}|{csv_text.STRAY_QUOTE})*+\n)*+'.encode()
)
_BLOCK_COLUMNS = ("block_number", "block", "bad_gzip")

# Maps a row to its file metadata (including `is_gzip`) and a byte stream of the file's content.
Opener = Callable[[dict[str, Any]], tuple[dict[str, Any], BinaryIO]]


def _split_into_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Strip the byte order mark and yield the content as one or more blocks, split at record boundaries."""
    buffer = stream.read(block_bytes + len(codecs.BOM_UTF8)).removeprefix(
        codecs.BOM_UTF8
    )
    while chunk := stream.read(block_bytes):
        end = _COMPLETE_RECORDS_PATTERN.match(buffer).end()
        if end:
            yield buffer[:end]
        else:
            chunk += stream.read(len(buffer))
        buffer = buffer[end:] + chunk
    yield buffer


def _read_file_blocks(
    metadata: dict[str, Any], raw_stream: BinaryIO, block_bytes: int
) -> Iterator[dict[str, Any]]:
    with io.BufferedReader(raw_stream) as reader:
        metadata = metadata | {"is_empty": not reader.peek(1)}
        try:
            stream = (
                gzip.GzipFile(fileobj=reader, mode="rb")
                if metadata["is_gzip"]
                else reader
            )
            for block_number, block in enumerate(
                _split_into_blocks(stream, block_bytes)
            ):
                yield metadata | {
                    "block_number": block_number,
                    "block": block,
                    "bad_gzip": False,
                }
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield metadata | {"block_number": -1, "block": b"", "bad_gzip": True}


def _unpack_batches(
    batches: Iterable[pa.RecordBatch],
    opener: Opener,
    schema: pa.Schema,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    blocks, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for block in _read_file_blocks(*opener(row), block_bytes):
            blocks.append(block)
            buffered_bytes += len(block["block"]) + ROW_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(blocks, schema)
                blocks, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(blocks, schema)


def unpack_with_opener(opener: Opener, rows: DataFrame, block_bytes: int) -> DataFrame:
    """Open each file with `opener` and return one or more block rows per file, with `is_gzip` and `is_empty` flags."""
    rows = rows.withColumn("is_gzip", F.rlike("url", F.lit(GZIP_URL_PATTERN)))
    block_ddl = "is_empty boolean, block_number bigint, block binary, bad_gzip boolean"
    schema = StructType.fromDDL(f"{rows.drop('content').schema.toDDL()}, {block_ddl}")
    unpack_fn = partial(
        _unpack_batches,
        opener=opener,
        schema=to_arrow_schema(schema),
        block_bytes=block_bytes,
    )
    return rows.mapInArrow(unpack_fn, schema).hint("rebalance")


def unpack(feed_files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Unpack the files stored in the binary `content` column into blocks."""
    downloads = feed_files.withColumn(
        "content", F.expr(f"if(status_code = {HTTP_OK}, content, NULL)")
    )
    return unpack_with_opener(
        lambda row: (row, io.BytesIO(row.pop("content"))), downloads, block_bytes
    )


def expected_header(dataset_column: str) -> Column:
    """Return the expected column names for the feed named in `dataset_column`, or null if it is unknown."""
    headers = (
        F.when(F.col(dataset_column) == name, ",".join(columns))
        for name, columns in FEED_COLUMNS.items()
    )
    return F.split(F.coalesce(*headers), ",")


def validate_feed_files(blocks: DataFrame) -> DataFrame:
    """Validate `unpack` output and return one row per file: its `header`, `outcome` and, if 'ok', `records` count.

    The outcome is the first failed check: 'http_error', 'empty', 'bad_gzip', 'bad_encoding', 'missing_column' (also
    for an unknown dataset), or 'bad_csv' for an unclosed quote or a record with more fields than the header.
    """
    file_columns = [name for name in blocks.columns if name not in _BLOCK_COLUMNS]
    text = F.col("block").cast("string")
    block_metrics = blocks.withColumn(
        "outline", csv_text.mask_quoted_values(text)
    ).select(
        *file_columns,
        "bad_gzip",
        (~F.is_valid_utf8(text)).alias("bad_encoding"),
        F.struct("block_number", csv_text.first_record(text).alias("line")).alias(
            "opening"
        ),
        *csv_text.csv_shape_metrics(F.col("outline")),
    )
    file_metrics = block_metrics.groupBy(*file_columns).agg(
        *(
            F.max(name).alias(name)
            for name in ("bad_gzip", "bad_encoding", "unclosed", "width")
        ),
        F.sum("line_count").alias("line_count"),
        F.expr("min(opening) FILTER (WHERE line_count > 0)").alias("opening"),
    )
    has_columns = F.array_size(
        F.array_except(expected_header("dataset"), "header")
    ).eqNullSafe(0)
    outcome = f"""CASE
        WHEN status_code != {HTTP_OK} THEN 'http_error'
        WHEN is_empty THEN 'empty'
        WHEN bad_gzip THEN 'bad_gzip'
        WHEN bad_encoding THEN 'bad_encoding'
        WHEN NOT has_columns THEN 'missing_column'
        WHEN unclosed OR width > size(header) THEN 'bad_csv'
        ELSE 'ok' END"""
    return (
        file_metrics.withColumn("header", csv_text.split_fields(F.col("opening.line")))
        .withColumn("has_columns", has_columns)
        .withColumn("outcome", F.expr(outcome))
        .withColumn("records", F.expr("if(outcome = 'ok', line_count - 1, NULL)"))
        .selectExpr(
            *file_columns,
            "header",
            "opening.block_number AS header_block",
            "outcome",
            "records",
        )
    )


class ValidatedFeeds:
    """Feed file blocks that are materialized and validated once, then loaded per dataset."""

    def __init__(self, blocks: DataFrame):
        self._blocks = materialize(blocks, "feed-blocks")
        self.files = materialize(validate_feed_files(self._blocks), "feed-files")

    def records(self, dataset: str, files: DataFrame | None = None) -> DataFrame:
        """Parse the dataset's valid files into its expected columns. `files` selects a subset of `self.files`."""
        columns = FEED_COLUMNS[dataset]
        dataset_filter = F.col("dataset") == dataset
        positions = ", ".join(
            f"int(array_position(header, '{name}')) - 1" for name in columns
        )
        valid_files = (self.files if files is None else files).where(
            dataset_filter & (F.col("outcome") == "ok")
        )
        lines = F.posexplode(csv_text.records(F.col("block").cast("string"))).alias(
            "line_number", "line"
        )
        return (
            self._blocks.where(dataset_filter)
            .join(
                valid_files.selectExpr(
                    "file_id", "header_block", f"array({positions}) AS positions"
                ),
                "file_id",
            )
            .select("positions", "block_number", "header_block", lines)
            .where("block_number > header_block OR line_number > 0")
            .select("positions", csv_text.split_fields(F.col("line")).alias("fields"))
            .selectExpr(
                "transform(positions, at -> nullif(get(fields, at), '')) AS ordered"
            )
            .selectExpr(
                *(
                    f"get(ordered, {index}) AS {name}"
                    for index, name in enumerate(columns)
                )
            )
        )
