"""Corpus jobs, each of which applies one operator to full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), each a Parquet file or directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.decontamination import flag_contaminated
from snapgrid.llm.exact_copies import find_exact_duplicates
from snapgrid.llm.language import identify_languages, train_language_model
from snapgrid.llm.licenses import scan_licenses, summarize_spans
from snapgrid.llm.main_text import extract_main_text
from snapgrid.llm.mixing import MixtureConfig, cyclic_weights, plan_mix
from snapgrid.llm.near_copies import SimilarityConfig, find_near_duplicates
from snapgrid.llm.text import is_held_out
from snapgrid.llm.token_shards import write_token_shards
from snapgrid.llm.tokenizing import Vocabulary
from snapgrid.llm.toxicity import score_toxicity, train_toxicity_model
from snapgrid.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table
from snapgrid.storage import new_temp_path

MIXTURE = MixtureConfig(cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer used for training: lower-case BPE within words, with EOS token id 1."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True, folder=folder)


def token_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents' token ids to searchable shards and return their content checksums."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or new_temp_path(spark, "tokens")
    return write_token_shards(
        docs, output_dir, load_word_vocabulary(), from_files=True
    ).checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the documents and score all of them.

    This is positive-unlabelled learning: labels only supply the positives and the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity_model(
        docs.filter(~is_held_out()), labels.filter("toxic = 1"), prior
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it names or quotes."""
    return summarize_spans(scan_licenses(read_table(spark, data_dir, "documents")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates (Jaccard >= 0.85 on five-word shingles), keeping the smallest id."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(similarity=0.85)).drop("n_rows")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_chunks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and apply it to all of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page according to the longest rule that matches its URL."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture the size of the corpus, with source weights cycling through 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE).drop("content")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a quarter of it reworded."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)
