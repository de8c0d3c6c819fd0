"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Chunk boundaries depend on content, so a passage is split the same way wherever it appears. Each
distinct chunk is shuffled once and compared byte for byte with other chunks that have the same
hash. Each document is then represented by its *recipe*, the ordered list of its chunk identifiers,
which is about 2% of its size. Equal recipes imply identical texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.text import lower_ascii
from snapgrid.operators.lookups import lookup
from snapgrid.storage import materialize

# A segment ends at a newline or sentence terminator, or after 256 characters if there is none.
_SEGMENT_PATTERN = r"[^\n.!?。]{0,255}+(?s:.?)"
_MAX_SEGMENTS = 256
_MAX_BROADCAST_BYTES = 8 << 20


def find_exact_duplicates(
    docs: DataFrame, segments_per_chunk: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    For each ``doc_id``, returns ``keep_id`` (the largest id in its group), ``group_size``,
    ``kept``, and the normalised text's ``text_sha256`` and ``n_chunks``. Chunks average
    ``segments_per_chunk`` sentences. Reducing ``hash_bits`` causes more hash collisions but never
    changes the result.

    Null texts are treated as empty, and empty texts are duplicates of each other. Rows with the
    same ``doc_id`` and text count as one document. A null ``doc_id`` sorts lowest, so it is kept
    only if it has no duplicate. Other columns are ignored, and empty input returns no rows.
    """
    chunks = _build_hashed_chunks(docs, segments_per_chunk, hash_bits)
    with_variants = chunks.join(
        _find_hash_collisions(chunks), ["digest", "chunk"], "left"
    )
    chunk_ref = F.struct(
        "position", "digest", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    refs_by_doc = with_variants.groupBy("doc_id", "text_sha256").agg(
        F.array_sort(F.collect_set(chunk_ref)).alias("steps")
    )
    recipe = F.arrays_zip("steps.digest", "steps.variant").alias("recipe")
    recipes = materialize(refs_by_doc.select("doc_id", "text_sha256", recipe))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup(recipes, groups, ["recipe"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").cast("long").alias("n_chunks"),
    )


def split_chunks(df: DataFrame, segments_per_chunk: int = 16) -> DataFrame:
    """Explode a non-null ``text`` column into rows of ``position`` and ``chunk``.

    A chunk ends after each segment whose hash is a multiple of ``segments_per_chunk``. An empty
    text produces one row.
    """
    is_boundary = f"pmod(xxhash64(segment), {segments_per_chunk}) = 0 OR (i + 1) % {_MAX_SEGMENTS} = 0"
    # The pattern's last match is empty and must not become a separate chunk.
    boundaries_sql = f"transform(_segments, (segment, i) -> if(({is_boundary}) AND i + 2 < _count, i + 1, NULL))"
    chunk_sql = "array_join(slice(_segments, _cuts[i] + 1, stop - _cuts[i]), '')"
    chunks_sql = f"transform(slice(_cuts, 2, size(_cuts)), (stop, i) -> {chunk_sql})"
    other_cols = [name for name in df.columns if name != "text"]
    return (
        df.withColumn(
            "_segments", F.regexp_extract_all("text", F.lit(_SEGMENT_PATTERN), 0)
        )
        .withColumn("_count", F.size("_segments"))
        .withColumn(
            "_cuts",
            F.expr(f"concat(array(0), array_compact({boundaries_sql}), array(_count))"),
        )
        .select(
            *other_cols,
            F.posexplode_outer(F.expr(chunks_sql)).alias("position", "chunk"),
        )
    )


def _build_hashed_chunks(
    docs: DataFrame, segments_per_chunk: int, hash_bits: int
) -> DataFrame:
    texts = docs.select(
        "doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text")
    )
    chunks = split_chunks(
        texts.withColumn("text_sha256", F.sha2("text", 256)), segments_per_chunk
    )
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return chunks whose digest collides with a lexicographically smaller chunk's.

    They are numbered from 1 as ``variant``, so digest and variant uniquely identify a chunk.
    Grouping by digest rather than content lets each task deduplicate its chunks map-side before
    the only shuffle of the text data.
    """
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.collect_set("chunk").alias("chunks")
    )
    variants = chunks_by_digest.filter(F.size("chunks") > 1).select(
        "digest", F.posexplode(F.array_sort("chunks")).alias("variant", "chunk")
    )
    collisions = materialize(variants.filter("variant > 0"))
    estimated_bytes = (
        collisions.agg(F.sum(F.octet_length("chunk") + 32)).first()[0] or 0
    )
    return (
        F.broadcast(collisions)
        if estimated_bytes <= _MAX_BROADCAST_BYTES
        else collisions
    )
