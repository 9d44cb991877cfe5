"""Model tests covering output rows, performance on held-out data and data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.shop import Shop
from tests.support import assert_same_rows, rows, fetch_duckdb_rows
from tillhouse.models.abuse import bot_traffic_score, review_fraud_rings
from tillhouse.models.customers import (
    recommend_unseen,
    customer_segments,
    recommend_goods,
)
from tillhouse.models.orders import category_demand_forecast, order_payment_risk
from tillhouse.models.texts import goods_category_suggest, review_complaint_model
from tillhouse.sinks.scratch import materialize

CUTOFF = date(2024, 3, 11)
MINUTES_PER_DAY = 24 * 60
AFTER_CUTOFF = 7 * MINUTES_PER_DAY


def compute_auc(predictions):
    """Return the ROC AUC: the probability that a random positive outscores a random negative, ties counting half."""
    positive, negative = (
        np.array([score for _, label, score in predictions if label == target])
        for target in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def get_viewed_goods(data_dir, condition):
    goods_by_user = defaultdict(set)
    views_sql = f"SELECT userId, goodsId FROM hits WHERE userId NOTNULL AND goodsId NOTNULL AND {condition}"
    for user, goods_id in fetch_duckdb_rows(data_dir, views_sql):
        goods_by_user[user].add(goods_id)
    return goods_by_user


def test_payment_risk(spark, data_dir):
    expected_sql = f"""
        SELECT orderId, orderId NOT IN (SELECT orderId FROM order_changes WHERE event_type <> 'delete' AND isPay = 1)
        FROM placed_orders WHERE orderStatus = -2 AND committed >= '{CUTOFF}'"""
    predictions = rows(order_payment_risk(spark, data_dir))
    _, unpaid, risks = map(np.array, zip(*predictions, strict=True))
    assert [row[:2] for row in predictions] == fetch_duckdb_rows(data_dir, expected_sql)
    assert 0 <= risks.min() <= risks.max() <= 1
    if min(unpaid.sum(), (~unpaid).sum()) >= 50:
        assert compute_auc(predictions) >= 0.7
        assert abs(risks.mean() - unpaid.mean()) <= 0.08


def test_complaint_scores(spark, data_dir):
    holdout_sql = f"""SELECT msg_id, starScore <= 2, comments FROM reviews
                WHERE starScore BETWEEN 1 AND 5 AND instant >= '{CUTOFF}'"""
    reviews = fetch_duckdb_rows(data_dir, holdout_sql)
    predictions = rows(review_complaint_model(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in reviews]
    score_by_text = {}
    for (*_, text), (*_, score) in zip(reviews, predictions, strict=True):
        assert 0 <= score_by_text.setdefault(text or "", score) == score <= 1
    if min(Counter(row[1] for row in predictions).values()) >= 50:
        assert compute_auc(predictions) >= 0.9


def test_category_suggestions(spark, data_dir):
    goods = fetch_duckdb_rows(
        data_dir, "SELECT goodsId, goodsFirstCatId FROM goods_paths"
    )
    train_labels = {
        goods_id: category
        for goods_id, category in goods
        if category is not None and goods_id % 5
    }
    predictions = rows(goods_category_suggest(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        row for row in goods if row[0] not in train_labels
    ]
    assert {row[2] for row in predictions} <= set(train_labels.values())
    is_correct = [
        actual == suggested
        for _, actual, suggested in predictions
        if actual is not None
    ]
    if len(is_correct) >= 200:
        assert np.mean(is_correct) >= 0.7


def test_demand_forecast(spark, data_dir):
    lines_sql = """SELECT goodsFirstCatId, committed::DATE FROM placed_lines JOIN goods_paths USING (goodsId)
                WHERE goodsFirstCatId NOTNULL"""
    line_counts = Counter(fetch_duckdb_rows(data_dir, lines_sql))
    train_counts = Counter(
        category for category, day in line_counts.elements() if day < CUTOFF
    )
    forecast_days = [CUTOFF + timedelta(offset) for offset in range(7)]
    forecasts = rows(category_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == [
        (cat, day, line_counts[cat, day])
        for cat in sorted(train_counts)
        for day in forecast_days
    ]
    assert all(0 <= row[3] < np.inf for row in forecasts)
    if sum(row[2] for row in forecasts) >= 500:
        train_days = (CUTOFF - min(day for _, day in line_counts)).days
        baseline_error = sum(
            abs(actual - train_counts[category] / train_days)
            for category, _, actual, _ in forecasts
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
            < baseline_error
        )


def test_customer_segments(spark, data_dir):
    rfm = np.array(
        fetch_duckdb_rows(
            data_dir,
            "SELECT userId, recency_days, frequency, monetary FROM customer_rfm",
        )
    )
    log_rfm = np.log1p(rfm[:, 1:].clip(min=0))
    features = (log_rfm - log_rfm.mean(axis=0)) / np.where(
        np.ptp(log_rfm, axis=0) > 0, log_rfm.std(axis=0), np.inf
    )
    result = np.array(rows(customer_segments(spark, data_dir)))
    segments = result[:, 4].astype(int)
    assert result[:, 0].tolist() == rfm[:, 0].tolist()
    assert result[:, 1:4] == pytest.approx(features, abs=1e-9)
    assert set(segments) <= set(range(5))
    if len(np.unique(features, axis=0)) >= 100:
        assert len(set(segments)) == 5
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()
        assert (
            np.mean(
                ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
                == segments
            )
            >= 0.95
        )


def test_recommendations(spark, data_dir):
    train_views = get_viewed_goods(data_dir, f"instant < '{CUTOFF}'")
    holdout_views = get_viewed_goods(data_dir, f"instant >= '{CUTOFF}'")
    viewer_counts = Counter(
        goods_id for viewed in train_views.values() for goods_id in viewed
    )
    recommendations = defaultdict(list)
    for user, *entry in rows(recommend_goods(spark, data_dir)):
        recommendations[user].append(entry)
    assert recommendations.keys() <= train_views.keys()

    popular = sorted(
        viewer_counts, key=lambda goods_id: (-viewer_counts[goods_id], goods_id)
    )
    model_hits = baseline_hits = 0
    for user, viewed in train_views.items():
        ranks, recommended, scores = (
            [entry[column] for entry in recommendations[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(viewer_counts) - len(viewed)) + 1))
        assert len(
            {
                goods_id
                for goods_id in recommended
                if goods_id in viewer_counts and goods_id not in viewed
            }
        ) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        model_hits += len(holdout_views[user].intersection(recommended))
        baseline_hits += len(
            holdout_views[user].intersection(
                islice((goods_id for goods_id in popular if goods_id not in viewed), 10)
            )
        )
    if baseline_hits >= 50:
        assert model_hits >= 1.2 * baseline_hits


def build_shop_with_outcome(outcome):
    """Build a shop with one week of fixed history and post-cutoff records that depend on ``outcome``."""
    shop = Shop.with_catalogue()
    for key in range(1, 41):
        minute = key * 240
        shop.order("insert", key, minute, orderStatus=-2, orderSrc=key % 2)
        shop.order("update", key, minute + 5, isPay=key % 2)
        shop.line("insert", key, minute)
        shop.review(
            minute, starScore=(1, 5)[key % 2], comments=("太差了", "非常好")[key % 2]
        )
        for step in range(2):
            shop.hit(
                minute + step, f"/goods/{key % 13 + step + 1}", user=f"u{key % 9 + 1}"
            )
    shop.order("insert", 99, AFTER_CUTOFF, orderStatus=-2)
    shop.order("update", 99, AFTER_CUTOFF, isPay=outcome, orderSrc=outcome)
    shop.line(("update", "insert")[outcome], 99, AFTER_CUTOFF)
    shop.review(AFTER_CUTOFF, starScore=(1, 5)[outcome], comments="很差")
    shop.hit(AFTER_CUTOFF, f"/goods/{outcome + 1}", user="u1")
    return shop


@pytest.mark.parametrize(
    ("model", "truth"),
    [
        (order_payment_risk, ["unpaid"]),
        (review_complaint_model, ["complaint"]),
        (category_demand_forecast, ["actual"]),
        (recommend_goods, []),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, model, truth
):
    first_df, second_df = (
        model(
            spark, build_shop_with_outcome(outcome).write(tmp_path / str(outcome))
        ).drop(*truth)
        for outcome in (0, 1)
    )
    assert not first_df.isEmpty()
    assert_same_rows(first_df, second_df)


def test_every_visitor_gets_one_bot_score(spark, awkward_dir):
    scored_df = (
        bot_traffic_score(spark, awkward_dir)
        .filter("score BETWEEN 0 AND 1")
        .select("visitor", "hits")
    )
    assert rows(scored_df) == fetch_duckdb_rows(
        awkward_dir, "SELECT visitor, count(*) FROM hits GROUP BY visitor"
    )


def test_detects_bots_even_with_browser_user_agent(spark, tmp_path):
    shop = Shop.with_catalogue()
    for step in range(60):
        shop.hit(step / 60, f"/goods/{step}", address="10.0.0.2")
        shop.hit(step * 20, f"/goods/{step}", address="10.0.0.3")
    for step in range(12):
        shop.hit(step, "/goods/7", user="u1", referer="https://www.mall.example/")
    shop.cart(5)
    shop.hit(0, address="10.0.0.4", agent="MadeUpBot/1.0")
    shop.hit(0, address="10.0.0.5")
    assert rows(
        bot_traffic_score(spark, shop.write(tmp_path)).select("visitor", "is_bot")
    ) == [
        ("10.0.0.2", True),
        ("10.0.0.3", True),
        ("10.0.0.4", True),
        ("10.0.0.5", False),
        ("u1", False),
    ]


def test_detects_injected_fraud_rings_among_legitimate_reviewers(spark, tmp_path):
    # All accounts and reviews are synthetic test data.
    shop = Shop.with_catalogue()
    for user in range(100, 130):
        shop.cart(0, userId=str(user), guid=f"household-{user // 2}")
        shop.review(user * 90, userId=str(user), comments=f"honest opinion {user % 15}")
        shop.review(
            user * 90,
            userId=str(user),
            goodsId=str(20 + user % 10),
            comments="Arrived as described",
        )
    for user in ("1", "2"):
        shop.cart(0, userId=user, guid="shared")
        shop.review(
            int(user) * MINUTES_PER_DAY,
            userId=user,
            goodsId="8",
            comments=f"praise {user}",
        )
    for user in ("2", "3"):
        shop.review(
            int(user) * MINUTES_PER_DAY,
            userId=user,
            goodsId="9",
            comments="Best kettle ever" + "!" * int(user),
        )
    for user in ("4", "5"):
        shop.review(int(user), userId=user, goodsId="9", starScore=1)
    result_df = review_fraud_rings(spark, shop.write(tmp_path)).select(
        "ring_id", "userId", "intent", "evidence"
    )
    assert rows(result_df) == [
        *[("1", user, "inflate", "device,wording") for user in "123"],
        *[("4", user, "attack", "timing") for user in "45"],
    ]


def test_detects_fraud_rings_regardless_of_goods_popularity(spark, tmp_path):
    # All accounts and reviews are synthetic test data.
    shop, rings = Shop(), {}
    for goods_id, num_legitimate in (("1", 30), ("2", 100), ("3", 10_000)):
        for user in range(num_legitimate):
            text = "good" if user % 4 == 0 else f"honest opinion {goods_id} {user}"
            shop.review(
                user * 47 % (40 * MINUTES_PER_DAY),
                userId=f"{goods_id}-{user}",
                goodsId=goods_id,
                comments=text,
            )
        rings[goods_id] = [f"ring-{goods_id}-{user}" for user in range(8)]
        for user in rings[goods_id]:
            shop.cart(0, userId=user, guid=f"device-{goods_id}")
            shop.review(
                60 * int(goods_id),
                userId=user,
                goodsId=goods_id,
                comments=f"Wow {goods_id}",
            )
    result_df = review_fraud_rings(spark, shop.write(tmp_path)).select(
        "ring_id", "userId"
    )
    assert rows(result_df) == [
        (ring[0], user) for ring in rings.values() for user in ring
    ]


def test_heavy_users_get_exact_ranking_with_bounded_candidate_fetches(spark):
    similarities = [
        (
            anchor,
            rank,
            (anchor + 7 * rank) % 401 + 1,
            (1 + anchor / 999) / rank / (10 if anchor == 0 else 1),
        )
        for anchor in range(402)
        for rank in range(1, 401)
    ]
    viewed_by_user = {
        user: set(
            np.random.default_rng(user).choice(401, 100 * user, replace=False) + 1
        )
        for user in range(1, 5)
    }
    views = [
        (user, int(goods_id))
        for user, viewed in viewed_by_user.items()
        for goods_id in viewed
    ]
    recommendations_df, num_fetched = recommend_unseen(
        spark.createDataFrame(views, "userId bigint, goodsId bigint"),
        materialize(
            spark.createDataFrame(
                similarities,
                "anchor bigint, place bigint, goodsId bigint, strength double",
            )
        ),
        places=10,
    )
    expected = []
    for user, viewed in viewed_by_user.items():
        candidates = sorted(
            (score, goods_id)
            for anchor, _, goods_id, score in similarities
            if anchor in viewed or not anchor
        )
        scores = {
            goods_id: score for score, goods_id in candidates if goods_id not in viewed
        }
        ranked = sorted(scores, key=lambda goods_id: (-scores[goods_id], goods_id))[:10]
        expected += [
            (user, rank, goods_id, scores[goods_id])
            for rank, goods_id in enumerate(ranked, 1)
        ]
    assert rows(recommendations_df) == expected
    # Only the last user, who has viewed all goods but one, needs a full scan of the candidate lists.
    assert num_fetched <= 20 * 603 + 401 * 400
