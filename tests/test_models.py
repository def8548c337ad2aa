"""Test models for holdout performance against baselines, data leakage and handling of minimal input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, date_format, when

from storetally.ads import fit_campaign_response
from storetally.chat import chat_intent_model, suggest_intents
from storetally.customer_analytics import (
    QUARTER_END,
    YEAR_END,
    cluster_customers,
    customer_histories,
    score_repeat_buyers,
)
from storetally.customers import customer_summary, purchases
from storetally.products import forecast_demand
from tests.records import at, line, make_order
from tests.shop import ShopDataset
from tests.support import assert_same_rows, collect_sorted_tuples


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_repeat_buyer_scores_generalize_to_next_quarter_without_leakage(
    spark, sample_dir
):
    purchases_df = ShopDataset(spark, sample_dir).purchases
    scores_pdf = (
        score_repeat_buyers(purchases_df, YEAR_END, QUARTER_END)
        .toPandas()
        .set_index("cust_key")
        .sort_index()
    )
    labels = scores_pdf.bought_again
    base_rate = (
        customer_histories(purchases_df, [YEAR_END]).toPandas().bought_again.mean()
    )

    assert (
        area_under_curve(scores_pdf.probability, labels)
        > area_under_curve(-scores_pdf.days_since_last, labels) - 0.03
    )
    assert ((scores_pdf.probability - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean()

    point_in_time_df = score_repeat_buyers(
        purchases_df.where(col("order_date") <= QUARTER_END), YEAR_END, QUARTER_END
    )
    assert dict(
        collect_sorted_tuples(point_in_time_df, "cust_key", "probability")
    ) == pytest.approx(scores_pdf.probability.to_dict(), abs=1e-9)


def test_repeat_buyer_scoring_without_both_training_classes(rows):
    orders = [
        make_order(1, on="2025-03-31", call="1"),
        make_order(2, on="2025-06-29", call="1"),
    ]
    orders += [
        make_order(3, on="2025-03-01", call="2"),
        make_order(4, on="2025-06-30", call="2"),
        make_order(5, on=None, call="3"),
    ]
    purchases_df = purchases(rows("shop_orders", *orders))
    scores = collect_sorted_tuples(
        score_repeat_buyers(purchases_df, YEAR_END, QUARTER_END)
    )
    assert scores == [("1", 1, 1_000, 0, True, 0.5), ("2", 1, 1_000, 30, False, 0.5)]
    with pytest.raises(ValueError):
        score_repeat_buyers(purchases_df, YEAR_END, date(2025, 3, 30))


def test_clusters_have_lower_inertia_than_spend_tiers(spark, sample_dir):
    clusters_pdf = cluster_customers(
        ShopDataset(spark, sample_dir).customers
    ).toPandas()
    features = np.c_[
        np.log(clusters_pdf.total_amount),
        np.log(clusters_pdf.order_count),
        clusters_pdf.recency_days,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    clusters = clusters_pdf.cluster.to_numpy()
    tiers = np.minimum(clusters_pdf.total_amount // 100_000, 4).to_numpy()
    row_indices = np.arange(len(features))
    assert set(clusters) == set(range(5)) and clusters_pdf.recency_days.min() == 0
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() > 0.98
    assert (
        compute_squared_distances(clusters)[row_indices, clusters].sum()
        < compute_squared_distances(tiers)[row_indices, tiers].sum()
    )


def test_identical_customers_share_a_cluster(rows):
    orders_df = rows(
        "shop_orders",
        *(make_order(seq, call=str(seq)) for seq in range(7)),
        make_order(9, on=None, call="undated"),
    )
    assert (
        collect_sorted_tuples(
            cluster_customers(customer_summary(purchases(orders_df))),
            "recency_days",
            "cluster",
        )
        == [(0, 0)] * 7
    )


def test_forecast_meets_naive_baseline_without_leakage(spark, sample_dir):
    sales_df = ShopDataset(spark, sample_dir).table("stored_sales")
    forecast_df = forecast_demand(sales_df)
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.forecast_qty >= 0).all()
    errors = (
        forecast_pdf[["forecast_qty", "previous_qty"]]
        .sub(forecast_pdf.actual_qty, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_qty <= 1.05 * errors.previous_qty

    is_target_month = (
        date_format("order_date", "yyyy-MM") == forecast_pdf.target_month[0]
    )
    perturbed_df = forecast_demand(
        sales_df.withColumn("qty", when(is_target_month, 1_000).otherwise(col("qty")))
    )
    assert_same_rows(perturbed_df.drop("actual_qty"), forecast_df.drop("actual_qty"))


def test_forecast_covers_only_products_active_in_prior_twelve_months(rows):
    lines = [
        line("1", "too old", 1, "2024-02-29"),
        line("1", "a year ago", 1, "2024-03-01"),
    ]
    lines += [
        line("1", "returned", -3, "2025-02-01"),
        line("1", "new", 1, "2025-03-01"),
        line("1", "undated", 1, None),
    ]
    actual = collect_sorted_tuples(forecast_demand(rows("stored_sales", *lines)))
    assert [row[:4] for row in actual] == [
        ("a year ago", "2025-03", 0, 0),
        ("returned", "2025-03", -3, 0),
    ]
    assert actual[1][4] == 0


def test_intent_model_is_accurate_on_holdout_questions(spark, sample_dir):
    predictions_pdf = chat_intent_model(spark, sample_dir).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        len(holdout_pdf) > 100
        and (holdout_pdf.predicted_intent == holdout_pdf.keyword_intent).mean() > 0.95
    )
    assert predictions_pdf.confidence.between(0, 1).all() and "free_form" not in set(
        predictions_pdf.predicted_intent
    )


def test_intent_model_with_one_or_zero_training_examples(rows):
    questions_df = rows(
        "message_id: bigint, received_at: timestamp, utterance: string, intent: string",
        (1, at("2024-01-01"), "매출", "shop"),
        (2, at("2024-02-01"), "광고", "ads"),
        (3, at("2024-01-01"), "🔥", "free_form"),
        (4, at("2024-01-01"), "", "free_form"),
    )
    predictions = collect_sorted_tuples(
        suggest_intents(questions_df, at("2024-02-01")),
        "message_id",
        "split",
        "predicted_intent",
    )
    assert predictions == [
        (1, "train", "shop"),
        (2, "test", "shop"),
        (3, "unlabelled", "shop"),
    ]
    assert (
        collect_sorted_tuples(
            suggest_intents(questions_df, at("2024-01-01")),
            "predicted_intent",
            "confidence",
        )
        == [(None, None)] * 3
    )


def test_campaign_regression_requires_enough_days_and_spend_variance(rows):
    days = range(1, 8)
    points = [("line", n, n / 2, 5.0 + n) for n in days] * 2 + [
        ("flat", n, float(n), 0.1) for n in days
    ]
    points += [("same spend", n, 0.1, float(n)) for n in days] + [
        ("short", n, float(n), float(n)) for n in days[1:]
    ]
    campaigns_df = rows(
        "campaign_name: string, report_date: int, spend: double, purchase_value: double",
        *points,
    )
    fits = collect_sorted_tuples(
        fit_campaign_response(campaigns_df),
        "campaign_name",
        "marginal_roas",
        "r_squared",
    )
    assert fits == [
        ("flat", 0.0, None),
        ("line", pytest.approx(2.0), pytest.approx(1.0)),
    ]
