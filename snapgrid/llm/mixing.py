"""Source mixing to target weights by systematic sampling, using only DataFrame functions.

Within a source, each document covers a consecutive interval whose length is its expected number of
copies. All intervals are shifted by one random offset, and a document is emitted once for every
integer in its interval. Because documents are sorted by size, a source deviates from its target by
less than its longest document, whereas independent sampling would deviate by far more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted, row_hash
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.operators.ordering import (
    assign_range_buckets,
    nulls_last,
    number_rows,
    with_running_totals,
)
from snapgrid.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

WeightFunction = Callable[[DataFrame], DataFrame]

_DOCUMENT_KEYS = ["doc_id", "content"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale: copy counts are summed as integers so that rounding is the same on every run.
_UNIT = 1 << 24


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name; unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        records = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_table(
            sources.sparkSession, records, "source string, weight double"
        )
        return lookup(sources, weights_df, ["source"]).fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), index)
        return number_rows(sources, nulls_last(["source"])).withColumn("weight", weight)

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``share`` times the corpus word count, split across sources by weight.

    ``weigh`` adds a ``weight`` column to a DataFrame of sources. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the other sources.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many ``copies`` of each document to sample, without shuffling any text.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, ``copies``, ``source``, ``n_rows``, and ``content``, a hash of source and text.

    Null or empty text has size 0, and a null source is treated as a regular source. Sources with
    no words are not sampled. Rows with the same ``doc_id``, source and text are one document,
    counted in ``n_rows``, and a null ``doc_id`` is treated as a regular id. Other columns are
    ignored, and empty input returns no rows. The result is independent of input order and
    partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    row_sizes = docs.select(
        "doc_id", "source", size.alias("size"), _content_hash().alias("content")
    )
    doc_sizes = materialize(
        row_sizes.groupBy(*row_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    sources = _compute_source_targets(doc_sizes, config)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    expected = lookup(doc_sizes, sources, ["source"]).withColumns(
        {
            "expected": F.round(rate * _UNIT).cast("long"),
            "place": F.struct(
                "size", row_hash(["doc_id"], config.seed), "doc_id", "content"
            ),
        }
    )
    bucketed = assign_range_buckets(expected, ["source", "place"])
    running_totals = with_running_totals(bucketed, ["source"], "place", ["expected"])
    interval_start = F.col("expected_below") + F.pmod(
        row_hash(["source"], config.seed), _UNIT
    )
    intervals = running_totals.withColumn("begin", interval_start)
    copies = F.expr(f"(begin + expected) DIV {_UNIT} - begin DIV {_UNIT}")
    return intervals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "n_rows",
        "content",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows of ``docs``, unchanged, replicated according to :func:`plan_mix`.

    A document with several rows is deduplicated to the greatest row when cast to a string, so
    duplicates cannot push a source past its target or a document past ``max_epochs``.
    """
    plan = (
        plan_mix(docs, config)
        .filter("copies > 0")
        .select(*_DOCUMENT_KEYS, "copies", "n_rows")
    )
    selected, counts = materialize_with_metrics(
        plan,
        single=F.count_if(F.col("n_rows") == 1),
        repeated=F.count_if(F.col("n_rows") > 1),
    )
    row_struct = F.struct(*map(quoted, docs.columns)).alias("whole")
    keyed = docs.select("doc_id", _content_hash().alias("content"), row_struct)

    def join_full_rows(plan_subset: DataFrame, count: int) -> DataFrame:
        return lookup(
            keyed, broadcast_if_small(plan_subset, count), _DOCUMENT_KEYS, "inner"
        )

    sampled = join_full_rows(selected.filter("n_rows = 1"), counts["single"]).select(
        "whole", "copies"
    )
    if counts["repeated"]:
        duplicates = join_full_rows(selected.filter("n_rows > 1"), counts["repeated"])
        max_row = F.max_by("whole", F.col("whole").cast("string")).alias("whole")
        sampled = sampled.union(
            duplicates.groupBy(*_DOCUMENT_KEYS, "copies")
            .agg(max_row)
            .select(*sampled.columns)
        )
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return sampled.select("whole", explode_copies).select("whole.*")


def _content_hash() -> Column:
    return row_hash(["source", "text"])


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, with a broadcast hint if small enough."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources, source_count = materialize_with_count(config.weigh(totals))
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    # Each pass pins the sources that reach their cap, raising the allocation for the rest.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        updated = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            break
        words_per_weight = updated
    target = F.least(cap.cast("double"), weight * words_per_weight).alias("target")
    return broadcast_if_small(
        sources.select("source", "source_size", target), source_count
    )
