"""Tests for the corpus jobs and pipeline, using the sample tables and small synthetic datasets."""

import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from snapgrid import crosscheck
from snapgrid.llm import jobs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, random_words, table
from tests.running import in_background

REFERENCE_QUERIES = crosscheck.load_sql_statements("snapgrid.llm")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_job(session, name):
        scale = "sf0.1" if name == "toxicity_scores" else "sf0.01"
        return getattr(jobs, name)(session, str(data_root / scale)).toArrow()

    job_names = [
        *REFERENCE_QUERIES,
        "toxicity_scores",
        "document_languages",
        "page_articles",
    ]
    with in_background(spark, job_names, run_job) as futures:
        yield futures


def held_out(predictions, labels_path):
    df = predictions.to_pandas().merge(
        pq.read_table(labels_path).to_pandas(), on="doc_id"
    )
    assert df.held_out.tolist() == [zlib.crc32(b"%d" % i) % 4 == 2 for i in df.doc_id]
    return df[df.held_out]


def write_data_dir(spark, data_dir, documents, benchmark_items):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql(results, data_root, name):
    assert_matches_sql(
        results[name].result(), REFERENCE_QUERIES[name], data_root / "sf0.01"
    )


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(results, data_root):
    holdout_df = held_out(
        results["toxicity_scores"].result(), data_root / "sf0.1/labels.parquet"
    )
    assert holdout_df.predicted[holdout_df.toxic == 1].mean() > 0.85
    assert holdout_df.predicted[holdout_df.toxic == 0].mean() < 0.02


def test_language_accuracy_on_holdout_set(results, data_root):
    holdout_df = held_out(
        results["document_languages"].result(), data_root / "sf0.01/documents.parquet"
    )
    assert (holdout_df.lang_pred == holdout_df.lang).mean() > 0.98


def test_extracted_articles_match_article_tag_content(results, data_root):
    def get_expected_article(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist()
    actual = results["page_articles"].result().to_pylist()
    assert_same_rows([row.values() for row in actual], map(get_expected_article, pages))


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    passage = random_words(-1, 30)
    texts = [edited(random_words(seed, 150)) for seed in range(10, 40)]
    texts += [None, "", "404", texts[0], edited(random_words(11, 150), 70)]
    texts += [f"{texts[2][:300]} {edited(passage, 9)}"]
    rows = [
        (i, text, "xx" if i % 7 else None, [None, "a"][i % 2])
        for i, text in enumerate(texts)
    ]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[3]], [(1, edited(passage))])
    docs, ids_by_stage = jobs.read_table(spark, data_dir, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )

    clean_ids = list(range(30))
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 3, 33, 34, 35]),
        [*clean_ids, 35],
        clean_ids,
    ]
    assert sum(doc_id % 2 for doc_id in ids_by_stage[3]) in (21, 22) and len(
        ids_by_stage[3]
    ) in (29, 30, 31)
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[3]


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    texts = [
        *(edited(random_words(seed, 60)) for seed in range(12)),
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
    ]
    rows = [(i, text, "xx" if i % 5 else None, None) for i, text in enumerate(texts)]
    rows += [rows[1], (None, "no id", None, None), (None, None, None, None)]
    data_dir = write_data_dir(
        spark, tmp_path, [], [(1, edited(random_words(99, 30))), (None, None)]
    )
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(session, name):
        return stages[name](
            session, table(session, rows, DOCUMENT_SCHEMA), data_dir
        ).collect()

    with in_background(spark, stages, run_stage) as futures:
        stage_outputs = {name: future.result() for name, future in futures.items()}
    assert len(stage_outputs.pop("token_output")) == len(rows)
    input_rows = set(table(spark, rows, DOCUMENT_SCHEMA).collect())
    clean_rows = {row for row in input_rows if row.doc_id in range(12)}
    for name, output_rows in stage_outputs.items():
        assert clean_rows <= set(output_rows) <= input_rows, name


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).isEmpty()
