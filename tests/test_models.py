"""Tests that evaluate the models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotline.models.prices import PriceModel
from lotline.plans import appraisal, appraisal_sql, sales_sql
from lotline.plans.datasets import Datasets
from tests.support import (
    collect_by_key,
    connect_duckdb,
    key,
    make_parcel,
    query,
    write_tables,
)


def median_relative_error(predicted, actual: pd.Series) -> float:
    return ((predicted - actual).abs() / actual).median()


def test_price_model_beats_median_baseline_on_later_sales(spark, large_dir):
    predictions = appraisal.predict_sale_prices(spark, large_dir).toPandas()
    median_price_sql = f"SELECT median(last_sale_price) FROM ({appraisal_sql.HOMES}) WHERE NOT is_group_sale"
    baseline = connect_duckdb(large_dir).execute(median_price_sql).fetchall()[0][0]
    assert predictions.later_price.count() > 100
    assert median_relative_error(
        predictions.predicted_price, predictions.later_price
    ) < 0.5 * median_relative_error(baseline, predictions.later_price)


def test_saved_price_model_reproduces_predictions_and_handles_unseen_inputs(
    spark, rough_dir, rough_sql, tmp_path
):
    predictions_df = appraisal.predict_sale_prices(
        spark, rough_dir, f"{tmp_path}/model"
    )
    expected = rough_sql(f"""
        SELECT apn_normalized, h.is_group_sale IS FALSE AS in_training,
            first(price ORDER BY sale_date, s.row_no) AS later_price
        FROM ({appraisal_sql.HOMES}) h LEFT JOIN ({sales_sql.SALE_LEDGER}) s
            ON s.county = h.county AND parcel_key = apn_normalized AND NOT s.is_group_sale AND NOT before_cutoff
        GROUP BY ALL""")
    columns = ("apn_normalized", "in_training", "later_price")
    assert collect_by_key(predictions_df, *columns) == collect_by_key(
        expected, *columns
    )

    model = PriceModel.load(spark, f"{tmp_path}/model")
    homes_df = Datasets(spark, rough_dir).homes
    price_columns = ("apn_normalized", "predicted_price")
    assert collect_by_key(model.predict(homes_df), *price_columns) == collect_by_key(
        predictions_df, *price_columns
    )
    outliers_df = homes_df.withColumns(
        {
            "living_area_sqft": F.lit(2**62),
            "bedrooms": F.lit(None).cast("long"),
            "neighborhood": F.lit("unseen"),
        }
    )
    assert all(
        0 < price < 1e13
        for price in collect_by_key(
            model.predict(outliers_df), "apn_normalized", "predicted_price"
        ).values()
    )


def test_living_area_model_beats_median_baseline_on_held_out_buildings(
    spark, large_dir
):
    predictions = appraisal.impute_living_area(spark, large_dir).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (test.row_no % 5 == 0).all() and (train.row_no % 5 != 0).all()
    assert (predictions.recorded_sqft.isna() == (predictions.split == "missing")).all()
    assert (
        np.isfinite(predictions.predicted_sqft) & (predictions.predicted_sqft > 0)
    ).all()
    baseline_error = median_relative_error(
        train.recorded_sqft.median(), test.recorded_sqft
    )
    assert (
        median_relative_error(test.predicted_sqft, test.recorded_sqft)
        < 0.5 * baseline_error
    )


def test_approach_classifier_beats_majority_baseline_on_held_out_parcels(
    spark, rough_dir
):
    predictions = appraisal.infer_valuation_approach(spark, rough_dir).toPandas()
    test = predictions[predictions.split == "test"]
    majority_class = predictions[
        predictions.split == "train"
    ].valuation_approach.mode()[0]
    assert set(predictions.predicted_approach) == {"cma", "income", "land", "special"}
    assert predictions.confidence.between(0, 1).all()
    error_rates = [
        (test.valuation_approach != predicted).mean()
        for predicted in (test.predicted_approach, majority_class)
    ]
    assert error_rates[0] < 0.4 * error_rates[1]


def test_market_segments_are_compact_and_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    segment_by_apn = collect_by_key(
        appraisal.market_segments(spark, data_dir), "apn_normalized", "segment"
    )
    assert segment_by_apn == collect_by_key(
        appraisal.market_segments(spark, data_dir), "apn_normalized", "segment"
    )
    features_sql = f"""
        SELECT apn_normalized, bedrooms, bathrooms, year_built, ln(living_area_sqft) FROM ({appraisal_sql.HOMES})
        WHERE bedrooms NOTNULL AND bathrooms NOTNULL AND year_built BETWEEN 1850 AND 2026"""
    features = pd.DataFrame(query(connect_duckdb(data_dir), features_sql)).set_index(
        "apn_normalized"
    )
    assert set(features.index) == set(segment_by_apn) and set(
        segment_by_apn.values()
    ) == set(range(8))
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    segments = features.index.map(segment_by_apn)
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.98
    assert ((scaled - centroids[segments]) ** 2).sum() < 0.35 * (scaled**2).sum()


@pytest.mark.parametrize("n_homes", [0, 3])
def test_models_handle_empty_or_invalid_training_data(spark, tmp_path, n_homes):
    invalid_features = {
        "area_4_modification": "9e18",
        "number_of_bathrooms": "1e308",
        "number_of_bedrooms": "-1",
    }
    data_dir = write_tables(
        tmp_path,
        secured_roll=[make_parcel(n, land_use_code="A1") for n in range(n_homes)],
        parcel_characteristics=[
            dict(invalid_features, parcel_number=key(n), effective_year="1990")
            for n in range(n_homes)
        ],
        prop_char=[{"baths": "1e308"}] * n_homes,
    )
    output_checks = {
        appraisal.predict_sale_prices: "predicted_price BETWEEN 1 AND 1e13",
        appraisal.impute_living_area: "predicted_sqft BETWEEN 1 AND 1e13",
        appraisal.infer_valuation_approach: "predicted_approach = 'cma'",
        appraisal.market_segments: "segment = 0",
    }
    assert [
        job(spark, data_dir).where(condition).count()
        for job, condition in output_checks.items()
    ] == [n_homes] * 4
