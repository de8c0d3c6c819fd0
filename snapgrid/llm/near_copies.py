"""Near-duplicate removal using LSH forest candidates and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one *node*, so they never expand into pairs.
2. The LSH forest connects nodes into candidate groups (*families*), shuffling only signatures.
3. Text is fetched only for candidates, and their links are verified in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted
from snapgrid.llm.families import JaccardVerifier
from snapgrid.llm.lsh_forest import LshForest
from snapgrid.llm.minhash import ShingleSets
from snapgrid.llm.tasks import map_texts
from snapgrid.llm.text import utf8_bytes
from snapgrid.operators.components import find_connected_components
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize, materialize_with_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``similarity``. ``block_shingles`` limits how much one task compares at once and does not affect
    the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    forest: LshForest = LshForest()
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and self.shingle_words > 0):
            raise ValueError(
                "A similarity lies above 0 and up to 1, and a shingle has some words"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. For each ``doc_id``, returns
    ``n_shingles``, ``component_id`` (the smallest id in its group), ``kept`` (true only for the
    document with that id) and ``n_rows``.

    Text shorter than a shingle produces one shingle; null or blank text produces none and matches
    nothing. Rows that share a ``doc_id`` are one document, counted in ``n_rows``; if their texts
    differ, the one with the greatest hash is used. Rows with a null id are omitted. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), _text_hash().alias("version"), utf8_bytes()
    )
    signatures = materialize(_compute_signatures(texts, config))
    node = F.col("doc_id").alias("node")
    min_node = F.min(F.struct(node, "version", "n_shingles", "keys", "sketch"))
    distinct = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(min_node.alias("first"))
    )
    nodes = materialize(distinct.select("fingerprint", "first.*"))
    verifier = JaccardVerifier(
        texts.withColumnRenamed("doc_id", "node"),
        Fraction(config.similarity).limit_denominator(10_000),
        config.shingle_words,
        config.block_shingles,
    )
    components = verifier.components(_find_candidate_groups(nodes, config))
    component_by_fingerprint = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("least")
    )
    component = F.coalesce("least", "doc_id")
    return lookup(signatures, component_by_fingerprint, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, and all rows with a null ``doc_id``."""
    duplicates = find_near_duplicates(docs, config).filter("NOT kept OR n_rows > 1")
    affected, count = materialize_with_count(duplicates.select("doc_id", "kept"))
    unaffected = lookup(
        docs, broadcast_if_small(affected.select("doc_id"), count), ["doc_id"], "anti"
    )
    repeated_ids = affected.filter("kept").select("doc_id")
    canonical_row = F.max_by(F.struct(*map(quoted, docs.columns)), _text_hash()).alias(
        "whole"
    )
    repeated_rows = lookup(
        docs, broadcast_if_small(repeated_ids, repeated_ids.count()), ["doc_id"], "semi"
    )
    return unaffected.union(
        repeated_rows.groupBy("doc_id").agg(canonical_row).select("whole.*")
    )


def _text_hash() -> Column:
    return F.xxhash64(utf8_bytes())


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit fingerprint, LSH keys and sketch."""

    def compute_batch_signatures(batch: list[bytes]) -> Sequence:
        sets = ShingleSets.of(batch, config.shingle_words)
        fingerprints = [
            blake2b(shingles, digest_size=16).digest() for shingles in sets.split()
        ]
        return sets.sizes, fingerprints, *config.forest.sign(sets)

    signature_schema = (
        "n_shingles long, fingerprint binary, keys array<long>, sketch binary"
    )
    signatures = map_texts(
        texts, ["doc_id", "version"], compute_batch_signatures, signature_schema
    )
    max_version = F.max(F.struct(*signatures.columns[1:])).alias("chosen")
    documents = signatures.groupBy("doc_id").agg(
        max_version, F.count("*").alias("n_rows")
    )
    return documents.select("doc_id", "n_rows", "chosen.*")


def _find_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that have candidates, with their group id (``family``) and ``closeness``."""
    edges = config.forest.candidates(nodes, config.similarity)
    edges = materialize(
        edges.groupBy("node", "least").agg(F.sum("closeness").alias("closeness"))
    )
    return materialize(
        edges.groupBy("node")
        .agg(F.sum("closeness").alias("closeness"))
        .join(find_connected_components(edges.select("node", "least")), "node", "left")
        .join(nodes, "node")
        .selectExpr(
            "node",
            "version",
            "n_shingles",
            "closeness",
            "coalesce(root, node) AS family",
        )
    )
