"""Approximate nearest neighbour search over score profiles, without an all-pairs comparison.

Profiles are partitioned into cells around sampled pivots, and each is compared only with the
members of its few nearest cells (an inverted-file index). Those cells are found in the same way
among fewer pivots, level by level up to a single root, so the work per profile is logarithmic in
the number of profiles. Pivots are sampled uniformly from the distinct profiles, so cell sizes stay
balanced even when the distribution is skewed. Nothing is collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.operators.lookups import lookup
from snapgrid.operators.ordering import top_n_per_group
from snapgrid.storage import materialize, materialize_with_metrics

# Queries per shard and distances per batch. These bound task memory and do not affect the result.
_VISITORS_AT_ONCE = 50_000
_DISTANCES_PER_BATCH = 2_000_000


def find_nearest_peers(
    profiles: DataFrame, count: int = 5, num_probes: int = 16, fan_out: int = 1024
) -> DataFrame:
    """Return ``count`` other codes per row of ``profiles`` (``code``, ``profile``), nearest first.

    Distances are exact, but neighbours outside the ``num_probes`` searched cells are missed. More
    probes improve recall at a proportional cost. The index has enough levels to keep the average
    cell size at or below ``fan_out``.
    """
    code_profiles = materialize(profiles)
    # Search for one extra neighbour because results include the query itself. Among duplicate profiles
    # ties go to the smallest codes, so only those are candidates, and all reuse the first one's result.
    top_k = count + 1
    sample_hash = F.shiftrightunsigned(F.xxhash64("profile"), 11) / 2.0**53
    is_representative = F.col("copy") == 1
    candidates, metrics = materialize_with_metrics(
        top_n_per_group(code_profiles, ["profile"], ["code"], top_k, "copy"),
        profiles=F.greatest(F.count_if(is_representative), F.lit(1)),
        least_draw=F.coalesce(F.min(sample_hash), F.lit(0.0)),
    )
    num_levels = max(math.ceil(math.log(metrics["profiles"], fan_out)), 2)
    # Every cell contains its own pivot, so probing top_k cells always finds enough candidates.
    num_probes = max(num_probes, top_k)
    assignments = candidates.withColumn("cells", F.array(F.lit("")))
    queries_per_cell = metrics["profiles"]
    for level in reversed(range(1, num_levels)):
        profiles_per_pivot = metrics["profiles"] ** (level / num_levels)
        is_pivot = is_representative & (
            sample_hash <= max(1 / profiles_per_pivot, metrics["least_draw"])
        )
        nearest_pivots = _search_cells(
            assignments, is_pivot, num_probes, queries_per_cell
        )
        cells = nearest_pivots.selectExpr("code", "nearest.peer_code AS cells")
        assignments = materialize(candidates.join(cells, "code"))
        queries_per_cell = num_probes * profiles_per_pivot

    neighbours = _search_cells(assignments, F.lit(True), top_k, queries_per_cell)
    profile_neighbours = neighbours.join(
        candidates.where(is_representative), "code"
    ).select("profile", "nearest")
    peers_excluding_self = F.slice(
        F.filter("nearest", lambda peer: peer.peer_code != F.col("code")), 1, count
    )
    return (
        lookup(code_profiles, profile_neighbours, ["profile"])
        .select("code", F.posexplode(peers_excluding_self))
        .selectExpr("code", "pos + 1L AS position", "col.peer_code", "col.distance")
    )


def _search_cells(
    assignments: DataFrame, is_target: Column, wanted: int, queries_per_cell: float
) -> DataFrame:
    """Return each code's ``wanted`` nearest targets among those indexed in its ``cells``.

    A target is indexed in its first cell. Queries are sharded based on the average
    ``queries_per_cell``, and a cell's targets are replicated to each of its shards.
    """

    def search_shard(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        members = shard_pdf[shard_pdf["is_member"]].sort_values("code")
        queries = shard_pdf[~shard_pdf["is_member"]]
        if queries.empty or members.empty:
            return pd.DataFrame()
        member_vectors = np.stack(members["profile"])
        query_vectors = np.stack(queries["profile"])
        half_squared_norms = (member_vectors**2).sum(axis=1) / 2
        num_batches = math.ceil(
            len(query_vectors) * len(member_vectors) / _DISTANCES_PER_BATCH
        )
        nearest_indices = np.concatenate(
            [
                find_smallest_indices(
                    half_squared_norms - batch @ member_vectors.T,
                    min(wanted, len(member_vectors)),
                )
                for batch in np.array_split(query_vectors, num_batches)
            ]
        )
        return pd.DataFrame(
            {
                "code": queries["code"].to_numpy().repeat(nearest_indices.shape[1]),
                "peer_code": members["code"].to_numpy()[nearest_indices].ravel(),
                "distance": np.linalg.norm(
                    member_vectors[nearest_indices] - query_vectors[:, None], axis=2
                ).ravel(),
            }
        )

    def find_smallest_indices(matrix: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each row's smallest values; unlike ``argpartition``, ties are stable."""
        indices = np.empty((len(matrix), count), dtype=int)
        for i in range(count):
            indices[:, i] = matrix.argmin(axis=1)
            matrix[np.arange(len(matrix)), indices[:, i]] = np.inf
        return indices

    num_shards = math.ceil(queries_per_cell / _VISITORS_AT_ONCE)
    members_df = assignments.where(is_target).selectExpr(
        "cells[0] AS cell",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        "true AS is_member",
        "*",
    )
    queries_df = assignments.selectExpr(
        "explode(cells)", f"pmod(hash(code), {num_shards})", "false", "*"
    )
    shard_groups = (
        members_df.union(queries_df).drop("cells", "copy").groupBy("cell", "shard")
    )
    matches = shard_groups.applyInPandas(
        search_shard, "code string, peer_code string, distance double"
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "peer_code"))), 1, wanted
    )
    return matches.groupBy("code").agg(nearest.alias("nearest"))
