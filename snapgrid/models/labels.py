"""Classifiers for imputing ratings and sectors that are missing from a report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.models.discriminant import LinearDiscriminant
from snapgrid.operators.lookups import latest_per_key
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.daily import best_grade, get_complete_scores
from snapgrid.sources.tables import (
    GRADES,
    KEY_COLUMNS,
    SCORE_COLUMNS,
    filter_valid_rows,
)
from snapgrid.storage import materialize


def predict_ratings(ratings: DataFrame, split_date: date) -> DataFrame:
    """Train on the scores before ``split_date`` and predict ratings from that date onwards.

    Without training data, fall back to the middle grade with uniform-probability confidence.
    """
    examples = materialize(get_complete_scores(ratings, rating=best_grade()))
    train_df = examples.filter(F.col(DATE_COLUMN) < split_date)
    test_df = examples.filter(F.col(DATE_COLUMN) >= split_date)
    if model := LinearDiscriminant.fit(train_df, SCORE_COLUMNS, "rating"):
        return (
            model.calibrated(train_df, "rating")
            .predict(test_df, "predicted_rating")
            .drop(*SCORE_COLUMNS)
        )
    fallback = {
        "predicted_rating": GRADES[len(GRADES) // 2],
        "confidence": 1 / len(GRADES),
    }
    return test_df.select(
        *KEY_COLUMNS, "rating", *[F.lit(v).alias(name) for name, v in fallback.items()]
    )


def impute_sectors(ratings: DataFrame, valuations: DataFrame) -> DataFrame:
    """Predict every rated code's sector from its mean scores.

    The model is trained on codes with a known sector. Those ending in 0 or 5 are held out with
    ``role`` set to ``test``, so that users can estimate the accuracy of ``unlabelled`` predictions.
    """
    mean_scores = (
        filter_valid_rows(ratings)
        .groupBy("code")
        .agg(*[F.avg(s).alias(s) for s in SCORE_COLUMNS])
    )
    known_sectors = filter_valid_rows(valuations).filter("sector != ''")
    role = (
        F.when(F.isnull("sector"), "unlabelled")
        .when(F.right("code", F.lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    examples = materialize(
        mean_scores.dropna()
        .join(
            latest_per_key(known_sectors, ["code"], [DATE_COLUMN, "sector"]),
            "code",
            "left",
        )
        .withColumn("role", role)
    )
    if model := LinearDiscriminant.fit(
        examples.filter("role = 'train'"), SCORE_COLUMNS, "sector"
    ):
        predictions = model.predict(examples, "predicted_sector")
    else:
        predictions = examples.withColumn(
            "predicted_sector", F.lit(None).cast("string")
        )
    return predictions.select("code", "role", "sector", "predicted_sector")
