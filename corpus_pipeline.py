"""From raw documents to a tokenised training mix, in five stages.

Each stage consumes the previous stage's output. That output is written to shared storage and read
back, so an executor failure only recomputes part of a single stage.

Every stage returns no rows for empty input and never truncates long texts. All stages except the
last pass extra columns through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.decontamination import drop_contaminated
from snapgrid.llm.jobs import MIXTURE, read_table, load_word_vocabulary
from snapgrid.llm.language import filter_by_language_score, train_language_model
from snapgrid.llm.mixing import mix_sources
from snapgrid.llm.near_copies import drop_near_duplicates
from snapgrid.llm.token_shards import write_token_shards
from snapgrid.session import build_session
from snapgrid.storage import new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no language with a probability above 50%.

    Null and empty texts are dropped. Rows with a null ``lang`` are scored but excluded from
    training; if every ``lang`` is null, all rows are dropped. Duplicate rows get the same score.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps a single row with the smallest ``doc_id``. Null and blank texts are never
    treated as duplicates, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Rows with the same ``doc_id``, including null, are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    A null source forms its own group, a null text has zero words, and duplicate rows count once.
    """
    return mix_sources(docs, MIXTURE)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each stored row's checksum with the output ``folder``.

    Duplicate rows are all written, and null ids sort first. A null or empty text is encoded as
    just the end-of-document token.
    """
    store = write_token_shards(
        docs, new_temp_path(spark, "tokens"), load_word_vocabulary()
    )
    return store.checksums().withColumn("folder", F.lit(store.folder))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents and benchmark")
    stored = run(build_session(), parser.parse_args().data).groupBy("folder")
    stored.agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show(
        1, False
    )
