"""Extend short repeats (seeds) to the full repeated passages that contain them.

Seeds from the same passage occur in the same texts at the same relative offsets, called their occurrence pattern. Each
pattern's occurrences are stored once, as shifts from the first occurrence, and each seed becomes an interval in that
first text. Overlapping or adjacent intervals are merged, then extended for as long as all their occurrences match. This
extends them across any substring that is more frequent than the passage, such as a licence line in two copies of a
document.

The longest common prefix of a set of strings equals that of its lexicographic minimum and maximum. Extension is
therefore a plain aggregation with map-side partial aggregates, regardless of how often a passage occurs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.llm.stages import checkpoint_table
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.ranking import drop_duplicates_by_key

# Bytes compared on each side per pass: the initial size, the growth factor between passes and the upper limit.
INITIAL_EXTENSION_BYTES = 64
EXTENSION_GROWTH_FACTOR = 8
MAX_EXTENSION_BYTES = 1 << 21


def extend_seeds_to_passages(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each seed in both directions until its occurrences differ, and deduplicate the resulting passages.

    `seeds` has one row per occurrence of each `seed`, with its `row` and `start` in `texts` (row, text as bytes) and
    its `length`. The result has one row per occurrence of each `passage` and retains the seeds' other columns.
    """
    intervals, pattern_occurrences = _group_seeds_by_pattern(
        checkpoint_table(seeds, "seeds")
    )
    passages = _merge_intervals(
        intervals.withColumns({"open_start": F.lit(True), "open_end": F.lit(True)})
    )
    extension_bytes = INITIAL_EXTENSION_BYTES
    while not (extendable := passages.filter("open_start OR open_end")).isEmpty():
        finished = passages.filter("NOT (open_start OR open_end)")
        passages = _merge_intervals(
            finished.unionByName(
                _extend_passages(
                    extendable, pattern_occurrences, texts, extension_bytes
                )
            )
        )
        extension_bytes = min(
            extension_bytes * EXTENSION_GROWTH_FACTOR, MAX_EXTENSION_BYTES
        )

    first_rows = pattern_occurrences.groupBy("pattern").agg(F.min("row").alias("row"))
    content = F.substring(
        "text", F.col("start") + 1, F.col("end") - F.col("start")
    ).alias("passage")
    passage_texts = _with_text(passages.join(first_rows, "pattern"), texts).select(
        "pattern", "start", content
    )
    passage_occurrences = join_lookup(pattern_occurrences, passage_texts, ["pattern"])
    return passage_occurrences.withColumn(
        "start", F.col("start") + F.col("shift")
    ).drop("pattern", "shift")


def _group_seeds_by_pattern(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the seed intervals (pattern, start, end) and the occurrences of each pattern with their `shift`."""
    origins = seeds.groupBy("seed").agg(
        F.min(F.struct("row", "start"))["start"].alias("origin")
    )
    seeds_with_shift = join_lookup(seeds, origins, ["seed"]).withColumn(
        "shift", F.col("start") - F.col("origin")
    )
    pattern_hash = F.sum(F.xxhash64("row", "shift").cast("decimal(28)")).alias(
        "pattern"
    )
    seed_patterns = checkpoint_table(
        seeds_with_shift.groupBy("seed", "origin", "length").agg(pattern_hash),
        "patterns",
    )
    representative_seeds = seed_patterns.groupBy("pattern").agg(
        F.min("seed").alias("seed")
    )
    pattern_occurrences = join_lookup(
        seeds_with_shift, representative_seeds, ["seed"]
    ).drop("seed", "origin", "start", "length")
    return seed_patterns.selectExpr(
        "pattern", "origin AS start", "origin + length AS end"
    ), checkpoint_table(pattern_occurrences, "places")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals within each pattern.

    A pattern's intervals all lie in one text, which bounds the size of each window partition.
    """
    window = Window.partitionBy("pattern").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = intervals.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("gap").over(window)
    )
    bounds = F.min(F.struct("start", "open_start")).alias("left"), F.max(
        F.struct("end", "open_end")
    ).alias("right")
    return checkpoint_table(
        runs.groupBy("pattern", "run")
        .agg(*bounds)
        .select("pattern", "left.*", "right.*"),
        "passages",
    )


def _extend_passages(
    passages: DataFrame,
    pattern_occurrences: DataFrame,
    texts: DataFrame,
    extension_bytes: int,
) -> DataFrame:
    """Extend both boundaries of each passage over the bytes common to all its occurrences.

    A boundary that moves by the full `extension_bytes` stays open for the next pass.
    """
    start = F.col("start") + F.col("shift")
    end = F.col("end") + F.col("shift")
    left_length = F.least(start, F.lit(extension_bytes))
    # Hex-encode first, since Spark can reverse strings but not binary values.
    left_context = F.reverse(
        F.hex(F.substring("text", start - left_length + 1, left_length))
    )
    right_context = F.substring("text", end + 1, extension_bytes)
    occurrences = _with_text(
        join_lookup(
            pattern_occurrences.select("pattern", "row", "shift"), passages, ["pattern"]
        ),
        texts,
    )
    match_lengths = occurrences.groupBy("pattern", "start", "end").agg(
        F.shiftright(_common_prefix_length(left_context, 2 * extension_bytes), 1).alias(
            "before"
        ),
        _common_prefix_length(right_context, extension_bytes).alias("after"),
    )
    bounds = "start - before AS start", "end + after AS end"
    return match_lengths.selectExpr(
        "pattern",
        *bounds,
        f"before = {extension_bytes} AS open_start",
        f"after = {extension_bytes} AS open_end",
    )


def _common_prefix_length(values: Column, max_length: int) -> Column:
    """Return an aggregate expression that finds the length of the longest common prefix by binary search."""
    min_value = F.min(values)
    max_value = F.max(values)

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        min_chunk = F.substring(min_value, prefix_length + 1, step)
        max_chunk = F.substring(max_value, prefix_length + 1, step)
        return F.when(
            (F.length(min_chunk) == step) & (min_chunk == max_chunk),
            prefix_length + step,
        ).otherwise(prefix_length)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(max_length.bit_length()))]),
        F.lit(0),
        extend_prefix,
    )


def _with_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join in the `text` for each `row`. Rows are grouped by the join key first, so each text is shuffled at most once."""
    rows_by_text = rows.groupBy("row").agg(
        F.collect_list(F.struct(*rows.drop("row").columns)).alias("wanted")
    )
    distinct_texts = drop_duplicates_by_key(texts.select("row", "text"), "row")
    return distinct_texts.join(rows_by_text.hint("merge"), "row").select(
        "text", F.inline("wanted")
    )
