"""Read and write CSV directories using the bronze layer's CSV dialect.

All strings round-trip unchanged, except that empty strings are read back as null.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lodgewatch.schemas import string_schema
from lodgewatch.sources import files
from lodgewatch.sources.tables import with_file_count

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap their size.
RECORDS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read plain or gzipped CSV files as string columns.

    Column names come from the header unless `columns` is given. A header mismatch in any file fails the read.
    Unnamed columns, such as an exported DataFrame index, are dropped.
    """
    options = {**CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
    if columns is None:
        header = spark.read.options(**options).csv(path, header=False).first()
        columns = [name or "" for name in header or ()]
    return (
        spark.read.options(**options).schema(string_schema(columns)).csv(path).drop("")
    )


def overwrite_csv(
    rows: DataFrame, path: str, compression: str = "none", file_count: int | None = None
) -> None:
    """Overwrite the CSV directory at `path`. Empty input produces a single header-only file."""
    records_per_file = RECORDS_PER_FILE if file_count is None else 0
    writer = with_file_count(rows, file_count).write.mode("overwrite")
    writer.options(
        **CSV_OPTIONS,
        lineSep="\n",
        compression=compression,
        maxRecordsPerFile=records_per_file,
    ).csv(path)


def overwrite_partitioned_csv(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite `path` with CSV partitioned by `column`. Large partitions are split across multiple files."""
    writer = _partitioned_writer(rows.hint("rebalance", column), column)
    writer.options(**CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE).csv(
        path
    )


def overwrite_single_file_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite `path` with CSV partitioned by the string `column`, with exactly one file per partition.

    Only one task can write each file. Rows are therefore serialized and concatenated into chunks in parallel before
    the shuffle, so the task writing a large partition only has to copy bytes.
    """
    data_columns = rows.drop(column).columns
    lines = rows.select(
        F.col(column).alias("group"),
        F.to_csv(F.struct(*data_columns), CSV_OPTIONS).alias("text"),
    )
    chunks = lines.mapInArrow(_join_lines, lines.schema).withColumn(
        "is_body", F.lit(True)
    )
    header = F.to_csv(F.struct(*map(F.lit, data_columns)), CSV_OPTIONS)
    parts = chunks.union(
        rows.select(column).distinct().select(column, header, F.lit(False))
    )
    sorted_parts = (
        parts.withColumnRenamed("group", column)
        .repartition(column)
        .sortWithinPartitions(column, "is_body")
    )
    _partitioned_writer(sorted_parts.drop("is_body"), column).option(
        "maxRecordsPerFile", 0
    ).text(path)
    _rename_to_csv(rows.sparkSession, path, column)


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("group", use_threads=False)
            .aggregate([("text", "list")])
        )
        chunks = pc.binary_join(
            grouped["text_list"], pa.scalar("\n", batch["text"].type)
        )
        yield from pa.table({"group": grouped["group"], "text": chunks}).to_batches()


def _rename_to_csv(spark: SparkSession, path: str, column: str) -> None:
    """Rename the text writer's `.txt` files to `.csv` in every partition directory."""
    for folder in (
        files.join(path, name)
        for name in files.list_names(spark, path)
        if name.startswith(f"{column}=")
    ):
        for name in files.list_names(spark, folder):
            if name.endswith(".txt"):
                files.rename(
                    spark,
                    files.join(folder, name),
                    files.join(folder, f"{name.removesuffix('.txt')}.csv"),
                )


def _partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .partitionBy(column)
        .option("partitionOverwriteMode", "static")
    )
