"""Tests comparing sketch estimates with exact counts and evaluating models on held-out days."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col

from tests.support import (
    query_with_shared_terms,
    assert_same_rows,
    make_events_df,
    rows,
)
from viewmart.analytics import audience
from viewmart.enrichment.views import filter_valid_views
from viewmart.models import forecast, propensity, recommendations
from viewmart.plans import analyses, predictions
from viewmart.plans.predictions import CUTOFF
from viewmart.sources import tables

ACTIVITY_SCHEMA = (
    "device_id STRING, views BIGINT, days BIGINT, products BIGINT, cart_adds BIGINT"
)


def assert_estimates_close(estimated_rows, exact_rows):
    assert len(estimated_rows) == len(exact_rows)
    for estimated_row, exact_row in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        for estimated_count, exact_count in zip(
            estimated_row[2:], exact_row[2:], strict=True
        ):
            assert abs(estimated_count - exact_count) <= 0.03 * exact_count


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_approx_product_reach_is_within_tolerance(spark, odd_dir):
    exact_sql = """SELECT product_id, count(*), count(DISTINCT nullif(device_id, ''))
               FROM product_views WHERE product_id IS NOT NULL GROUP BY ALL"""
    assert_estimates_close(
        rows(analyses.approx_product_reach(spark, odd_dir)),
        query_with_shared_terms(odd_dir, exact_sql),
    )


def test_approx_rolling_reach_is_within_tolerance(spark, odd_dir):
    exact_sql = """SELECT d.*, count(DISTINCT device_id) FILTER (v.event_date = d.event_date),
                      count(DISTINCT device_id)
               FROM (SELECT DISTINCT store_id, event_date FROM device_views) d
               JOIN device_views v
                 ON v.store_id = d.store_id AND d.event_date - v.event_date BETWEEN 0 AND 6
               GROUP BY ALL"""
    assert_estimates_close(
        rows(analyses.approx_rolling_reach(spark, odd_dir)),
        query_with_shared_terms(odd_dir, exact_sql),
    )


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_order_and_duplicates(
    spark,
):
    def make_views_df(ids_df):
        return ids_df.selectExpr(
            "'p' AS product_id",
            "1 AS store_id",
            "DATE'2024-03-01' AS event_date",
            "'d' || id AS device_id",
        )

    unique_df = make_views_df(spark.range(200_000, numPartitions=1))
    duplicated_df = make_views_df(
        spark.range(200_000).union(spark.range(50_000)).repartition(7)
    )
    estimates = {
        rows(audience.estimate_product_reach(df), "devices")[0][0]
        for df in (unique_df, duplicated_df)
    }
    assert len(estimates) == 1 and abs(min(estimates) - 200_000) < 6_000

    sketches_df = audience.build_daily_sketches(unique_df).union(
        audience.build_daily_sketches(duplicated_df)
    )
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "sketch"))
    assert set(rows(audience.estimate_rolling_reach(sketches_df))[0][2:]) == estimates


def test_recommendations_outperform_popularity_baseline(spark, shop_dir):
    pairs_sql = "SELECT device_id, product_id FROM device_views WHERE product_id IS NOT NULL AND "
    train_products = group_pairs(
        query_with_shared_terms(shop_dir, f"{pairs_sql} event_date < '{CUTOFF}'")
    )
    holdout_products = group_pairs(
        query_with_shared_terms(shop_dir, f"{pairs_sql} event_date >= '{CUTOFF}'")
    )
    product_reach = Counter(
        product for products in train_products.values() for product in products
    )
    popular_products = sorted(
        product_reach, key=lambda product: (-product_reach[product], product)
    )

    recs_by_device = group_pairs(
        (row[0], row[1:])
        for row in rows(predictions.recommend_products(spark, shop_dir))
    )
    assert recs_by_device.keys() == train_products.keys()
    hits = baseline_hits = 0
    for device_id, recs in recs_by_device.items():
        ranks, products, scores = zip(*sorted(recs), strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(set(products) & (product_reach.keys() - train_products[device_id]))
            == 10
        )
        hits += bool(holdout_products[device_id] & set(products))
        unseen_products = [
            product
            for product in popular_products
            if product not in train_products[device_id]
        ]
        baseline_hits += bool(holdout_products[device_id] & set(unseen_products[:10]))
    assert hits > 1.3 * baseline_hits


def test_recommendations_fill_top_k_until_unseen_products_are_exhausted(spark):
    def make_view(device_id, product_index, day=1):
        local_time = f"2024-03-{day} 1:00:00"
        return {
            "device_id": device_id,
            "product_id": f"p{product_index:02}",
            "local_time": local_time,
        }

    events = [make_view(f"single{n}", n) for n in range(40)]
    events += [make_view("crawler", n) for n in range(37)] + [
        make_view("crawler", 99, day=20)
    ]
    recs_df = recommendations.generate_recommendations(
        filter_valid_views(make_events_df(spark, events)), CUTOFF
    )
    recs_by_device = group_pairs(rows(recs_df, "device_id", "product_id"))
    assert recs_by_device.pop("crawler") == {"p37", "p38", "p39"}
    assert [len(products - {"p99"}) for products in recs_by_device.values()] == [
        10
    ] * 40


def test_all_co_viewed_pairs_are_recommendation_candidates(spark):
    def make_view(device_id, product_id, day_and_time):
        return {
            "device_id": device_id,
            "product_id": product_id,
            "local_time": f"2024-03-{day_and_time}",
        }

    # Each device views "hub" then another product across noon; "regular" has viewed 25 of those.
    events = [make_view(f"d{n}", "hub", "1 11:59:00") for n in range(30)]
    events += [make_view(f"d{n}", f"p{n:02}", "1 12:00:00") for n in range(30)]
    events += [make_view("regular", f"p{n:02}", "3 1:00:00") for n in range(25)]
    events += [make_view("regular", "hub", "5 1:00:00")]
    events += [make_view(f"other{n}", f"hit{n % 10}", "1 1:00:00") for n in range(30)]
    recs_df = recommendations.generate_recommendations(
        filter_valid_views(make_events_df(spark, events)), CUTOFF
    )
    top_five_df = recs_df.where("device_id = 'regular' AND rank <= 5")
    assert rows(top_five_df, "product_id") == [(f"p{n}",) for n in range(25, 30)]


def test_cart_propensity_meets_auc_and_calibration_thresholds(spark, shop_dir):
    scored_rows = rows(predictions.cart_propensity(spark, shop_dir))
    sessions_sql = f"""SELECT device_id, min(t), count(*) FILTER (collection = 'add_to_cart') > 0
                   FROM session_views GROUP BY device_id, session HAVING min(t) >= '{CUTOFF}'"""
    assert_same_rows(
        [row[:3] for row in scored_rows],
        query_with_shared_terms(shop_dir, sessions_sql),
    )
    has_cart_add, probabilities = (
        np.array([row[column] for row in scored_rows]) for column in (2, 3)
    )
    pairwise_margins = (
        probabilities[has_cart_add][:, None] - probabilities[~has_cart_add]
    )
    assert (pairwise_margins > 0).mean() + (pairwise_margins == 0).mean() / 2 >= 0.65
    assert abs(probabilities.mean() - has_cart_add.mean()) < 0.05


def test_propensity_handles_training_data_without_cart_adds(spark):
    events = [
        {"device_id": "d", "local_time": f"2024-03-{day} 1:00:00"} for day in (1, 2, 20)
    ]
    scored_df = propensity.score_sessions(
        filter_valid_views(make_events_df(spark, events)), CUTOFF
    )
    assert rows(scored_df) == [("d", datetime.datetime(2024, 3, 20, 1), False, 0.25)]


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hourly_sql = (
        "SELECT store_id, event_date, hour, count(*) FROM archived_views GROUP BY ALL"
    )
    hourly_counts = Counter(
        {
            row[:3]: row[3]
            for row in query_with_shared_terms(data_dir, hourly_sql)
            if row[0] is not None
        }
    )
    mean_by_store = Counter()
    for (store, day, _), views in hourly_counts.items():
        mean_by_store[store] += views / (21 * 24) * (0 < (CUTOFF - day).days <= 21)

    forecast_rows = rows(predictions.forecast_hourly_views(spark, data_dir))
    assert len(forecast_rows) == 168 * len(
        {store for store, day, _ in hourly_counts if day < CUTOFF}
    )
    squared_errors = np.zeros(3)
    for store, day, hour, views, predicted in forecast_rows:
        assert views == hourly_counts[store, day, hour] and 0 <= predicted < math.inf
        last_week_views = hourly_counts[store, day - datetime.timedelta(7), hour]
        squared_errors += (
            np.array([predicted, last_week_views, mean_by_store[store]]) - views
        ) ** 2
    assert (
        squared_errors[0] < 0.9 * squared_errors[1]
        and squared_errors[0] < squared_errors[2]
    )


def test_forecast_uses_old_history_and_preserves_sharp_peak(spark):
    views_df = spark.range(6_000).selectExpr(
        "1 AS store_id",
        "DATE'2023-01-02' + int(id % 7) AS event_date",
        "CASE WHEN id % 2 = 0 THEN 20 ELSE id DIV 10 % 24 END AS hour",
    )
    predicted = dict(
        rows(
            forecast.build_hourly_forecast(views_df, CUTOFF, days=1), "hour", "forecast"
        )
    )
    assert min(predicted.values()) > 0 and predicted[20] > 20 * predicted[3]
    assert math.isclose(sum(predicted.values()), 6_000 / 7, rel_tol=0.02)


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    views_df = filter_valid_views(tables.events(spark, odd_dir))
    train_df = views_df.where(col("event_date") < CUTOFF)
    full_forecast_df, train_forecast_df = (
        forecast.build_hourly_forecast(df, CUTOFF).drop("views")
        for df in (views_df, train_df)
    )
    assert_same_rows(rows(full_forecast_df), rows(train_forecast_df))


def test_segments_are_compact_converged_and_ordered_by_activity(spark, shop_dir):
    segment_rows = rows(predictions.segment_devices(spark, shop_dir))
    activity_sql = """SELECT device_id, count(*), count(DISTINCT event_date),
                         count(DISTINCT product_id), count(*) FILTER (collection = 'add_to_cart')
                  FROM device_views GROUP BY ALL"""
    assert_same_rows(
        [row[:5] for row in segment_rows],
        query_with_shared_terms(shop_dir, activity_sql),
    )
    features = np.log1p([row[1:5] for row in segment_rows])
    labels = np.array([row[5] for row in segment_rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * len(
        features
    ) * features.var(axis=0).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
