"""Label propagation between nearby locations, using breadth-first search without materializing the edges.

Each iteration has two steps. An exact neighbour search propagates every changed label by one hop. Each task then
propagates labels within its local patches (batches of nearby locations) until convergence. The first step alone
guarantees correctness; the second lets a long path converge in one iteration per patch instead of one per edge.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.geo import EARTH_RADIUS_M, COORDINATE_COLUMNS, Grid
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.crowds import merge_by
from lodgewatch.operators.spatial import RangeIndex
from lodgewatch.scratch import materialize

PLACES_PER_PATCH = 2048
LINKS_PER_TILE = 256
_UNREACHED = np.iinfo(np.int64).max


def _propagate_in_patch(patch: pd.DataFrame, radius_m: float) -> pd.DataFrame:
    """Propagate changed labels within one patch. Each (hops, label) pair is encoded as a single sortable integer."""
    codes, labels = pd.factorize(patch["label"], sort=True)
    hop_cost = len(labels)
    costs = np.where(
        codes >= 0,
        patch["hops"].fillna(0).to_numpy(np.int64) * hop_cost + codes,
        _UNREACHED,
    )
    initial_costs = costs.copy()
    latitude, longitude = (
        np.radians(patch[axis].to_numpy()) for axis in COORDINATE_COLUMNS
    )
    unit_vectors = np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        axis=1,
    )
    cosine_threshold = np.cos(radius_m / EARTH_RADIUS_M) + 1e-15

    frontier = np.flatnonzero(patch["changed"])
    while frontier.size:
        is_adjacent = (
            np.einsum("ik,jk->ij", unit_vectors[frontier], unit_vectors)
            >= cosine_threshold
        )
        candidate_costs = np.where(
            is_adjacent, costs[frontier, None] + hop_cost, _UNREACHED
        ).min(axis=0)
        frontier = np.flatnonzero(candidate_costs < costs)
        costs[frontier] = candidate_costs[frontier]

    improved = costs < initial_costs
    return patch.assign(
        hops=patch["hops"].astype("float64").mask(improved, costs // hop_cost),
        label=patch["label"].mask(improved, labels.to_numpy()[costs % hop_cost]),
        changed=patch["changed"] | improved,
    )


def _propagate_in_patches(
    frames: Iterable[pd.DataFrame], radius_m: float, patch_size: int
) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), patch_size):
            patch = frame.iloc[start : start + patch_size]
            yield (
                _propagate_in_patch(patch, radius_m)
                if patch["changed"].any()
                else patch
            )


def propagate_labels(
    sources: DataFrame,
    targets: DataFrame,
    radius_m: float,
    patch_size: int = PLACES_PER_PATCH,
) -> DataFrame:
    """Return each target's minimum `hops` (each up to `radius_m`) to a source and the lowest `label` at that hop count.

    `sources` must have a string `label`, and locations must be distinct. Both results are null for unreachable targets.
    """
    tile_grid = Grid(radius_m * LINKS_PER_TILE)
    spatial_sort_keys = [
        tile_grid.cell(COORDINATE_COLUMNS, depth) for depth in range(4)
    ]
    propagate_locally = partial(
        _propagate_in_patches, radius_m=radius_m, patch_size=patch_size
    )
    merge_messages = merge_by(offer=F.min)

    frontier = sources.withColumn("hops", F.lit(0))
    pending = targets.selectExpr(
        *COORDINATE_COLUMNS, "int(NULL) AS hops", "string(NULL) AS label"
    )
    finalized = []
    for iteration in count(1):
        outgoing_messages = frontier.selectExpr(
            *COORDINATE_COLUMNS, "struct(hops + 1 AS hops, label) AS offer"
        )
        incoming_messages = RangeIndex(
            outgoing_messages, radius_m, merge_messages
        ).within(pending.select(*COORDINATE_COLUMNS))
        updated = (
            pending.join(
                merge_messages(incoming_messages, COORDINATE_COLUMNS),
                list(COORDINATE_COLUMNS),
                "left",
            )
            .withColumn(
                "changed",
                F.expr(
                    "offer IS NOT NULL AND (hops IS NULL OR offer < struct(hops, label))"
                ),
            )
            .selectExpr(
                *COORDINATE_COLUMNS,
                "if(changed, offer.hops, hops) AS hops",
                "if(changed, offer.label, label) AS label",
                "changed",
            )
        )
        rebalanced = (
            updated.withColumn("tile", tile_grid.cell())
            .hint("rebalance", "tile")
            .drop("tile")
        )
        state = rebalanced.sortWithinPartitions(*spatial_sort_keys).mapInPandas(
            propagate_locally, updated.schema
        )
        state = materialize(state, "spreading")

        frontier = state.where("changed")
        if frontier.isEmpty():
            return union_all([*finalized, state]).drop("changed")
        finalized.append(state.where(f"hops <= {iteration}"))
        pending = state.where(f"hops IS NULL OR hops > {iteration}").drop("changed")
