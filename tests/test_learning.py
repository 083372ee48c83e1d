"""Models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from hayloft.learning import queries
from hayloft.learning.cancellations import score_cancellations
from hayloft.learning.demand import forecast_demand
from hayloft.learning.recommendations import recommend_products
from hayloft.learning.segments import RFM_METRICS, segment_customers
from hayloft.model.periods import FORECAST_START, HOLDOUT_START
from hayloft.model.sql import TRANSACTIONS
from hayloft.scratch import materialize_with_metrics
from hayloft.sources.dataset import read_table, read_tables
from tests.comparison import assert_same_table, run_sql, to_tuples
from tests.rows import DAY, collect_sorted, make_shop_tables

MODELS = [
    queries.rental_cancellation_model,
    queries.category_demand_forecast,
    queries.product_recommendations,
    queries.customer_segments,
]


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_cancellation_scores_meet_auc_and_calibration_thresholds(spark, data_root):
    scored = queries.rental_cancellation_model(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    positive_scores = scored.cancel_probability[scored.cancelled].to_numpy()
    negative_scores = scored.cancel_probability[~scored.cancelled].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    assert auc >= 0.68
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.cancelled.mean(), abs=0.05
    )


def test_cancellation_scores_ignore_holdout_labels(spark, awkward_dir):
    rentals = read_table(spark, awkward_dir, "rental")
    is_holdout = F.col("rental_date") >= HOLDOUT_START
    status = F.when(is_holdout, "cancelled").otherwise(F.col("status"))
    relabelled = rentals.withColumn("status", status)
    original_scores, relabelled_scores = (
        dict(
            collect_sorted(
                score_cancellations(df, HOLDOUT_START),
                "rental_code",
                "cancel_probability",
            )
        )
        for df in (rentals, relabelled)
    )

    assert len(original_scores) == rentals.filter(is_holdout).count()
    assert all(0 <= probability <= 1 for probability in original_scores.values())
    assert relabelled_scores == pytest.approx(original_scores)


def test_cancellation_scoring_works_in_session_with_observed_metrics(spark):
    statuses = [
        {"status": status} for status in ("cancelled", "booked", "booked", "booked")
    ]
    rentals = make_shop_tables(
        spark, rental=[{"rental_date": date(2026, 1, 1)}, *statuses]
    )["rental"]
    materialized, _ = materialize_with_metrics(rentals, size=F.count("*"))
    scored = score_cancellations(materialized, HOLDOUT_START)
    assert to_tuples(scored) == [("R1", False, pytest.approx(0.25, abs=1e-3))]


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0), (["booked"], 0), (["cancelled"], 1)]
)
def test_single_class_training_data_predicts_that_class(spark, history, expected):
    rows = [
        {"rental_date": date(2026, 1, 1)},
        *[{"status": status} for status in history],
    ]
    scored = score_cancellations(
        make_shop_tables(spark, rental=rows)["rental"], HOLDOUT_START
    )
    assert to_tuples(scored) == [("R1", False, expected)]


def test_demand_forecast_beats_monthly_average_baseline(spark, data_root):
    forecast = queries.category_demand_forecast(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    forecast_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert (
        forecast_error
        <= 0.9 * (forecast.baseline_units - forecast.actual_units).abs().sum()
    )


def test_demand_forecast_reports_correct_actuals_and_baseline_without_leakage(
    spark, data_dir
):
    expected = run_sql(
        data_dir,
        f"""WITH {TRANSACTIONS}
        SELECT category_code, '2026-0' || range AS month,
            sum(quantity * (strftime(order_date, '%Y-%m') = '2026-0' || range)::INT)::BIGINT
                AS actual_units,
            sum(quantity * (year(order_date) = 2025)::INT) / 12 AS baseline_units
        FROM sold JOIN product USING (product_code), range(1, 7)
        GROUP BY 1, 2 HAVING min(year(order_date)) < 2026""",
    )
    headers, lines, products = read_tables(
        spark, data_dir, "order_header", "order_line", "product"
    )
    forecast = forecast_demand(headers, lines, products, FORECAST_START)
    train_headers = headers.filter(F.col("order_date") < FORECAST_START)
    train_only_forecast = forecast_demand(
        train_headers, lines, products, FORECAST_START
    )
    predictions = collect_sorted(forecast, "forecast_units", "category_code", "month")

    assert_same_table(forecast.drop("forecast_units").toArrow(), expected)
    assert all(0 <= units < np.inf for units, *_ in predictions)
    assert predictions == collect_sorted(
        train_only_forecast, "forecast_units", "category_code", "month"
    )


def get_purchases(data_dir: str, date_operator: str) -> dict[str, set]:
    statement = f"""WITH {TRANSACTIONS} SELECT customer_code, list(product_code) FROM sold
        WHERE product_code IS NOT NULL AND order_date {date_operator} '{HOLDOUT_START}' GROUP BY 1"""
    return {
        customer: set(products)
        for customer, products in to_tuples(run_sql(data_dir, statement))
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list]:
    """Return recommendations per customer after checking count, novelty and consecutive ranks."""
    history = get_purchases(data_dir, "<")
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for customer, rank, product in collect_sorted(
        queries.product_recommendations(spark, data_dir)
    ):
        recs[customer].append(product)
        assert rank == len(recs[customer])
    assert set(recs) <= set(history)
    for customer, purchased in history.items():
        assert set(recs[customer]) <= catalogue - purchased
        assert (
            len(set(recs[customer]))
            == len(recs[customer])
            == min(10, len(catalogue - purchased))
        )
    return recs


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    history = get_purchases(data_dir, "<")
    holdout = get_purchases(data_dir, ">=")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: islice(
            [product for product in ranked_products if product not in purchased], 10
        )
        for customer, purchased in history.items()
    }

    def count_hits(recs: dict) -> int:
        return sum(
            len(holdout.get(customer, set()) & set(top))
            for customer, top in recs.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, data_dir)
    ) > 1.5 * count_hits(best_sellers)


def test_recommendations_handle_small_catalogues_and_ignore_holdout_purchases(
    spark, awkward_dir
):
    recs = get_validated_recommendations(spark, awkward_dir)
    headers, lines = read_tables(spark, awkward_dir, "order_header", "order_line")
    train_headers = headers.filter(F.col("order_date") < HOLDOUT_START)

    for customer, rank, product in to_tuples(
        recommend_products(train_headers, lines, HOLDOUT_START)
    ):
        assert recs[customer][rank - 1] == product


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_ordered_by_spend(spark, data_root, scale):
    customers = queries.customer_segments(spark, str(data_root / scale)).toPandas()
    log_rfm = np.log1p(
        customers[list(RFM_METRICS)].astype(float).clip(lower=0)
    ).to_numpy()
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = customers.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(segments) == set(range(5))
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_customer_segments_report_correct_rfm_metrics(spark, awkward_dir):
    expected_sql = f"""WITH {TRANSACTIONS}
        SELECT customer_code, (DATE '2026-06-30' - max(order_date))::INT AS recency_days,
            count(DISTINCT order_code) AS orders, sum(amount) AS spend
        FROM sold GROUP BY 1"""
    actual = queries.customer_segments(spark, awkward_dir).drop("segment").toArrow()
    assert_same_table(actual, run_sql(awkward_dir, expected_sql))


def test_identical_customers_share_one_segment(spark):
    tables = make_shop_tables(
        spark,
        order_header=[{}, {"customer_code": "C2"}],
        order_line=[{}, {"order_code": "O2"}],
    )
    segmented = segment_customers(tables["order_header"], tables["order_line"], DAY)
    assert collect_sorted(segmented, "customer_code", "segment") == [
        ("C1", 0),
        ("C2", 0),
    ]
