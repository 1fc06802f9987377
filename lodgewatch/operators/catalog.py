"""Column comment helpers. Parquet and Delta persist comments with the table; ORC and text formats do not."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.cleaning import require_columns


def with_column_comments(rows: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach a comment to each named column. Raise `MissingColumnsError` if a column does not exist."""
    require_columns(rows, comments, "The commented table")
    return rows.select(
        *(
            (
                F.col(field.name).alias(
                    field.name,
                    metadata={**field.metadata, "comment": comments[field.name]},
                )
                if field.name in comments
                else field.name
            )
            for field in rows.schema
        )
    )


def describe_columns(table: DataFrame) -> DataFrame:
    """Return one row per column of `table` with column_name, position (1-based), data_type and comment."""
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("comment"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.sparkSession.tvf.inline(F.array(*entries))
