"""Streaming deduplication that handles arbitrarily late duplicates and heavily skewed keys."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key. The streaming state holds every key seen.

    Spark's streaming `dropDuplicates` shuffles every row, so all duplicates of a hot key would go to one task. To
    limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    return stream.mapInArrow(
        partial(_deduplicate_within_batches, key=key), stream.schema
    ).dropDuplicates([key])
