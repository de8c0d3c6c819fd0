"""Test model estimates against brute-force results or held-out data, using synthetic panels."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapgrid.models import jobs, labels, peers, prices, scores, sketches
from snapgrid.models.discriminant import LinearDiscriminant
from snapgrid.operators.columns import create_local_table
from snapgrid.sources.tables import (
    GRADES,
    LISTINGS,
    RATINGS,
    SCORE_COLUMNS,
    VALUATION_METRICS,
    VALUATIONS,
)
from tests.compare import assert_same_rows
from tests.samples import NAN, make_edge_case_tables, make_df, parse_day

DAYS = [date(2025, 8, 1) + timedelta(days=n) for n in range(40)]
CODE_COUNT, STYLE_COUNT = 300, 8
SCORE_NAMES = list(SCORE_COLUMNS)


@pytest.fixture(scope="module")
def panel(spark):
    """Generate codes in eight styles, with slowly drifting scores that drive grade and price drift."""
    rng = np.random.default_rng(0)
    style_centroids = rng.uniform(2, 9, (STYLE_COUNT, len(SCORE_COLUMNS)))
    valuations = [("20250832", "0", "x", 1.0), ("20250801", None, "x", NAN)]
    ratings = []
    for code_id in range(CODE_COUNT):
        style = rng.integers(STYLE_COUNT)
        latent_scores = rng.normal(style_centroids[style], 0.8)
        price = 1000.0
        for day in DAYS:
            latent_scores = rng.normal(latent_scores, 0.1)
            true_scores = latent_scores.round().clip(1, 10).astype(int).tolist()
            price *= math.exp(
                rng.normal(0.004 * (true_scores[2] - 5.5), 0.01 * (1 + code_id % 3))
            )
            grade = GRADES[
                int(np.clip(rng.normal(true_scores[0] + true_scores[1]) // 4, 0, 4))
            ]
            observed_scores = [
                score if rng.random() > 0.01 else None for score in true_scores
            ]
            ratings.append(
                (
                    f"{day:%Y%m%d}",
                    str(code_id),
                    grade if code_id % 9 else "--",
                    *observed_scores,
                )
            )
            sector = f"sector {style}" if code_id % 7 else ""
            valuations.append((f"{day:%Y%m%d}", str(code_id), sector, price))
    return (
        make_df(spark, VALUATIONS, "target_date code sector price", valuations).cache(),
        make_df(
            spark,
            RATINGS,
            f"target_date code rating {' '.join(SCORE_COLUMNS)}",
            ratings * 2,
        ).cache(),
    )


def load_valid_rows(table_name):
    pdf = pd.DataFrame(make_edge_case_tables()[table_name])
    return pdf.assign(target_date=pdf.target_date.map(parse_day)).dropna(
        subset="target_date"
    )


def load_complete_scores():
    return (
        load_valid_rows("ratings")
        .groupby(["target_date", "code"])[SCORE_NAMES]
        .max()
        .dropna()
    )


def test_rating_predictions_beat_majority_baseline_without_label_leakage(panel):
    cutoff_date = DAYS[30]
    result_df = labels.predict_ratings(panel[1], cutoff_date)
    labelled_pdf = result_df.toPandas().dropna(subset="rating")
    accuracy = (labelled_pdf.rating == labelled_pdf.predicted_rating).mean()
    assert labelled_pdf.target_date.min() == cutoff_date
    assert accuracy > labelled_pdf.rating.value_counts(normalize=True).max() + 0.2
    assert labelled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.08)

    altered_rating = F.expr(f"if(target_date < '{cutoff_date:%Y%m%d}', rating, 'E')")
    altered_result_df = labels.predict_ratings(
        panel[1].withColumn("rating", altered_rating), cutoff_date
    )
    assert_same_rows(altered_result_df.drop("rating"), result_df.drop("rating"))


def test_grade_probabilities_are_uniform_without_training_data(panel):
    result_df = labels.predict_ratings(panel[1], DAYS[0]).select(
        "predicted_rating", "confidence"
    )
    assert_same_rows(result_df.distinct(), [("C", 0.2)])


def test_sectors_are_imputed_for_held_out_codes(panel):
    valuations_df, ratings_df = panel
    result_rows = labels.impute_sectors(ratings_df, valuations_df).collect()
    for row in result_rows:
        code_id = int(row.code)
        assert row.role == (
            "unlabelled" if code_id % 7 == 0 else "train" if code_id % 5 else "test"
        )
    assert len(result_rows) == CODE_COUNT
    held_out = [row for row in result_rows if row.role == "test"]
    assert np.mean([row.sector == row.predicted_sector for row in held_out]) > 0.9

    altered_df = valuations_df.withColumn(
        "sector", F.expr("if(code RLIKE '[05]$', 'other', sector)")
    )
    altered_result_df = labels.impute_sectors(ratings_df, altered_df).select(
        "code", "predicted_sector"
    )
    assert_same_rows(
        altered_result_df, [(row.code, row.predicted_sector) for row in result_rows]
    )


def test_held_out_scores_are_imputed_accurately_without_leakage(panel):
    result_df = scores.impute_scores(panel[1], DAYS[19])
    result_pdf = result_df.toPandas()
    held_out_pdf = result_pdf.dropna(subset="actual")
    baseline_errors = held_out_pdf.actual - held_out_pdf.groupby(
        "score"
    ).actual.transform("mean")
    assert (result_pdf.target_date == DAYS[19]).sum() == CODE_COUNT * len(SCORE_COLUMNS)
    assert ((held_out_pdf.actual - held_out_pdf.estimate) ** 2).mean() < (
        baseline_errors**2
    ).mean() / 16

    altered_scale = F.expr(f"if(target_date = '{DAYS[19]:%Y%m%d}', 99, scale)")
    altered_result_df = scores.impute_scores(
        panel[1].withColumn("scale", altered_scale), DAYS[19]
    )
    assert_same_rows(altered_result_df.drop("actual"), result_df.drop("actual"))


def test_missing_and_held_out_scores_are_imputed_within_range(spark, awkward_dir):
    daily_scores = (
        load_valid_rows("ratings").groupby(["target_date", "code"])[SCORE_NAMES].max()
    )
    expected = [
        (day, code, score, None if math.isnan(value) else int(value))
        for (day, code), values in daily_scores.iterrows()
        for score, value in values.items()
        if math.isnan(value) or day == date(2025, 8, 20)
    ]
    result_rows = jobs.fill_missing_scores(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in result_rows], expected)
    assert all(1 <= row.estimate <= 10 for row in result_rows)


def test_clusters_are_compact_converged_and_deterministic(panel):
    result_df = scores.cluster_by_style(panel[1])
    pdf = result_df.join(scores.get_latest_score_profiles(panel[1]), "code").toPandas()
    points = np.stack(pdf.profile)
    clusters = pdf.cluster.to_numpy()
    centroids = np.stack([points[clusters == k].mean(axis=0) for k in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert len(pdf) == CODE_COUNT
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(pdf)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (pdf.distance**2).sum() < 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    assert_same_rows(scores.cluster_by_style(panel[1].repartition(5)), result_df)


@pytest.mark.parametrize("levels", [[4, 4], [7, 2, 7, 5]])
def test_small_input_yields_one_cluster_per_distinct_profile(spark, levels):
    rows = [
        ("20250801", str(i), *[level] * len(SCORE_COLUMNS))
        for i, level in enumerate(levels)
    ]
    ratings_df = make_df(
        spark, RATINGS, f"target_date code {' '.join(SCORE_COLUMNS)}", rows
    )
    expected = [
        (str(i), sorted(set(levels)).index(level), 0.0)
        for i, level in enumerate(levels)
    ]
    assert_same_rows(scores.cluster_by_style(ratings_df), expected)


def test_principal_components_match_covariance_eigendecomposition(spark, awkward_dir):
    covariance = load_complete_scores().cov().to_numpy()
    result_pdf = jobs.score_components(spark, awkward_dir).toPandas()
    for component, variance in enumerate(
        sorted(np.linalg.eigvalsh(covariance))[:-4:-1], 1
    ):
        component_pdf = (
            result_pdf[result_pdf.component == component]
            .set_index("score")
            .loc[SCORE_NAMES]
        )
        vector = component_pdf.loading.to_numpy()
        assert covariance @ vector == pytest.approx(variance * vector)
        assert (np.linalg.norm(vector), vector.max()) == pytest.approx(
            (1, np.abs(vector).max())
        )
        assert component_pdf.variance.to_numpy() == pytest.approx(variance)
        assert component_pdf.variance_share.to_numpy() == pytest.approx(
            variance / covariance.trace()
        )


def test_fair_values_match_ridge_regression_per_date(spark, awkward_dir):
    ratios = (
        load_valid_rows("valuations")
        .query("0 < pbr < inf")
        .groupby(["target_date", "code"])
        .pbr.max()
    )
    expected = []
    for _, pdf in (
        load_complete_scores().join(ratios, how="inner").groupby("target_date")
    ):
        design = np.column_stack([np.ones(len(pdf)), pdf[SCORE_NAMES]])
        augmented_design = np.vstack([design, np.eye(12)[1:]])
        weights = np.linalg.lstsq(augmented_design, [*np.log(pdf.pbr), *np.zeros(11)])[
            0
        ]
        fair_pbr = np.exp(design @ weights)
        expected += [
            (*key, pbr, f, pbr / f) for key, pbr, f in zip(pdf.index, pdf.pbr, fair_pbr)
        ]
    assert_same_rows(jobs.fair_value_model(spark, awkward_dir), expected)


@pytest.mark.parametrize("fan_out", [1024, 20], ids=["two levels", "three levels"])
def test_nearest_peer_search_has_high_recall(spark, monkeypatch, fan_out):
    monkeypatch.setattr(peers, "_VISITORS_AT_ONCE", 1000)
    # Uniformly distributed profiles are the worst case for an index. A third of the codes share one profile.
    points = (
        np.random.default_rng(0)
        .integers(1, 11, (4500, len(SCORE_COLUMNS)))
        .astype(float)
    )
    points[3000:] = points[3000]
    records = [(f"{i:04}", point.tolist()) for i, point in enumerate(points)]
    profiles_df = create_local_table(
        spark, records, "code string, profile array<double>"
    )
    peers_df = peers.find_nearest_peers(profiles_df, fan_out=fan_out)
    peers_pdf = peers_df.toPandas().sort_values(["code", "position"])

    assert peers_pdf.position.tolist() == [1, 2, 3, 4, 5] * len(points)
    assert peers_pdf.equals(peers_pdf.sort_values(["code", "distance", "peer_code"]))
    hits = []
    for i, peer_ids in enumerate(
        peers_pdf.peer_code.astype(int).to_numpy().reshape(-1, 5)
    ):
        distances = np.linalg.norm(points - points[i], axis=1)
        assert len({i, *peer_ids}) == 6
        assert np.allclose(
            peers_pdf.distance.to_numpy()[5 * i : 5 * i + 5], distances[peer_ids]
        )
        hits.append(distances[peer_ids] <= np.partition(distances, 5)[5])
    assert np.mean(hits[:3000]) >= 0.9
    assert np.mean(hits[3000:]) == 1


def test_discriminant_handles_high_cardinality_labels(spark):
    records = [(f"label {n}", 9.0 * (n % 25), 9.0 * (n // 25)) for n in range(600)]
    df = create_local_table(spark, records, "label string, x double, y double")
    predictions_df = LinearDiscriminant.fit(df, ["x", "y"], "label").predict(
        df, "guess"
    )
    assert predictions_df.where("guess = label").count() == 600


def test_small_input_returns_all_other_codes_as_peers(spark):
    records = [("a", [0.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 0.0])]
    peers_df = peers.find_nearest_peers(
        create_local_table(spark, records, "code string, profile array<double>")
    )
    expected = [
        ("a", 1, "c", 0.0),
        ("a", 2, "b", 5.0),
        ("b", 1, "a", 5.0),
        ("b", 2, "c", 5.0),
    ]
    assert_same_rows(peers_df, [*expected, ("c", 1, "a", 0.0), ("c", 2, "b", 5.0)])


def test_forecasts_beat_last_price_baseline_with_calibrated_intervals(panel):
    train_dfs = [df.where(f"target_date <= '{DAYS[-6]:%Y%m%d}'") for df in panel]
    forecasts = (
        prices.forecast_prices(*train_dfs)
        .where("horizon = 5")
        .toPandas()
        .set_index("code")
    )
    history = (
        panel[0].toPandas().pivot(index="code", columns="target_date", values="price")
    )
    last_price, actual_price = (
        history.loc[forecasts.index, f"{DAYS[i]:%Y%m%d}"] for i in (-6, -1)
    )

    assert len(forecasts) == CODE_COUNT
    model_error = (np.log(actual_price / forecasts.forecast_price) ** 2).mean()
    assert model_error < 0.75 * (np.log(actual_price / last_price) ** 2).mean()
    coverage = actual_price.between(forecasts.lower_price, forecasts.upper_price).mean()
    assert 0.85 <= coverage <= 0.97
    backtest = prices.backtest_forecasts(*panel).where("horizon = 5").first()
    assert (backtest.code_count, backtest.band_coverage) == pytest.approx(
        (CODE_COUNT, coverage)
    )


def test_forecast_ignores_unconfirmed_price_spike(spark):
    series = {
        "spike": [50.0, 50.0, 5000.0],
        "split": [50.0, 50.0, 5.0, 5.0],
        "new": [7.0, NAN],
    }
    rows = [
        (f"{day:%Y%m%d}", code, p)
        for code, ps in series.items()
        for day, p in zip(DAYS, ps)
    ]
    valuations_df = make_df(spark, VALUATIONS, "target_date code price", rows)
    result_df = prices.forecast_prices(
        valuations_df, make_df(spark, RATINGS, "", []), horizons=1
    )
    expected = [("spike", 50.0), ("split", 5.0), ("new", 7.0)]
    assert_same_rows(result_df.select("code", "forecast_price"), expected)


def test_approx_period_counts_are_close_to_exact_counts(spark):
    rows = [
        (
            day,
            str(code_id) if code_id % 50 else None,
            f"name {code_id % 900}" if code_id % 3 else None,
        )
        for i, day in enumerate(DAYS[25:37])
        for code_id in range(2000 * i, 2000 * i + 6000)
    ]
    rows_by_period = defaultdict(list)
    for row in rows:
        week_start = row[0] - timedelta(days=row[0].weekday())
        for key in (
            ("week", week_start),
            ("month", row[0].replace(day=1)),
            ("all", DAYS[25]),
        ):
            rows_by_period[key].append(row)
    records = [(f"{day:%Y%m%d}", code, name) for day, code, name in rows] + [
        ("", "x", "x")
    ]
    listings_df = make_df(spark, LISTINGS, "target_date code name", records)
    daily_sketches = sketches.build_daily_sketches(
        listings_df, make_df(spark, VALUATIONS, "", [])
    )

    result_rows = sketches.estimate_period_counts(daily_sketches).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(rows_by_period)
    for row in result_rows:
        days, codes, names = zip(*rows_by_period[row[:2]])
        assert row.date_count == len(set(days))
        assert row.approx_codes == pytest.approx(len(set(codes) - {None}), rel=0.05)
        assert row.approx_entities == pytest.approx(
            len(set(zip(codes, names))), rel=0.05
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, awkward_dir, data_root):
    for data_dir in (awkward_dir, str(data_root / "sf0.01")):
        values_by_group = defaultdict(list)
        for row in VALUATIONS.read(spark, data_dir).collect():
            for metric in VALUATION_METRICS:
                if parse_day(row.target_date) and math.isfinite(row[metric] or 0):
                    values_by_group[row.sector, metric] += (
                        [] if row[metric] is None else [row[metric]]
                    )
        result_rows = jobs.approx_metric_quantiles(spark, data_dir).collect()
        expected_counts = Counter(
            {key: len(values) for key, values in values_by_group.items()}
        )
        assert (
            Counter({row[:2]: row.value_count for row in result_rows})
            == expected_counts
        )
        for sector, metric, count, *estimates in result_rows:
            sorted_values = np.sort(values_by_group[sector, metric])
            assert estimates == sorted(estimates)
            for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
                ranks = np.flatnonzero(sorted_values == estimate) + 1
                assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1
