"""Customer segmentation and product recommendations."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.times import to_epoch_seconds
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.operators.keyed import join_salted, join_skewed, top_n_per_key
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.plans.shop_data import ShopData
from tillhouse.reports.customers import buyer_measures
from tillhouse.reports.goods import count_goods_transitions
from tillhouse.sinks.scratch import materialize, materialize_measured

_RFM_FEATURES = {
    "z_recency": "recency_days",
    "z_frequency": "frequency",
    "z_monetary": "monetary",
}
_MAX_STARTS = 6
# Stop restarting once the within-cluster share of the total variance is at most this ratio.
_GOOD_FIT_COST_RATIO = 1 / 3
_NEIGHBOUR_BUCKETS = 64


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, frequency and monetary value.

    The metrics are the same as in ``customer_rfm``. Segment IDs are arbitrary.
    """
    buyers, buyer_count = buyer_measures(ShopData(spark, data_dir))
    log_features = project(
        buyers,
        "userId",
        **{
            feature: f"log1p(greatest({source_col}, 0))"
            for feature, source_col in _RFM_FEATURES.items()
        },
    )
    feature_stats = aggregate_by(
        log_features,
        **{
            feature: f"array(avg({feature}), stddev_pop({feature}))"
            for feature in _RFM_FEATURES
        },
    ).first()
    z_score_exprs = {
        feature: f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in feature_stats.asDict().items()
        if stddev
    }
    scaled_df = project(
        log_features,
        "userId",
        **{feature: z_score_exprs.get(feature, "0D") for feature in _RFM_FEATURES},
    )
    if not z_score_exprs:
        return extend(scaled_df, segment="0")
    features_df = VectorAssembler(
        inputCols=list(_RFM_FEATURES), outputCol="features"
    ).transform(scaled_df)
    return (
        _fit_best_kmeans(
            features_df, segments, variance=buyer_count * len(z_score_exprs)
        )
        .transform(features_df)
        .drop("features")
    )


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, variance: float
) -> KMeansModel:
    """Return the lowest-cost k-means model, retrying poor fits with new seeds to avoid bad local optima."""
    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(
                k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
            ).fit(features_df)
        )
        if models[-1].summary.trainingCost <= _GOOD_FIT_COST_RATIO * variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def recommend_goods(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, places: int = 10
) -> DataFrame:
    """Recommend the top products that each signed-in user had not viewed before ``cutoff``.

    A product's score is its highest similarity to any product the user has viewed.
    """
    views = materialize(
        ShopData(spark, data_dir)
        .signed_in_views()
        .filter(f"second < {to_epoch_seconds(cutoff)}")
    )
    viewed_goods = materialize(views.select("userId", "goodsId").distinct())
    recommendations, _ = recommend_unseen(
        viewed_goods, _rank_neighbours(views, viewed_goods), places
    )
    return recommendations


def recommend_unseen(
    viewed_goods: DataFrame, neighbours: DataFrame, places: int
) -> tuple[DataFrame, int]:
    """Return each user's top unseen ``neighbours`` of ``viewed_goods``, and the number of candidates fetched.

    Neighbours are fetched in rank order, doubling the depth each iteration. An anchor product is pruned once
    its remaining neighbours cannot enter the user's top results. A user who has viewed n products needs at most
    n + ``places`` neighbours per anchor, even for a best seller that is linked to every product.
    """
    user_limits = aggregate_by(viewed_goods, "userId", needed=f"count(*) + {places}")
    anchors = union(
        join_skewed(viewed_goods.toDF("userId", "anchor"), user_limits, ["userId"]),
        extend(user_limits, anchor="0L"),
    )
    previous_results = []
    previous_depth = 0
    depth = places
    fetched_count = 0
    while True:
        neighbour_batch = neighbours.filter(
            f"place > {previous_depth} AND place <= {depth}"
        )
        candidates, metrics = materialize_measured(
            join_salted(anchors, neighbour_batch, ["anchor"], "userId").filter(
                "place <= needed"
            ),
            fetched="count(*)",
        )
        fetched_count += metrics["fetched"]
        unseen = project(
            candidates.join(viewed_goods, viewed_goods.columns, "anti"),
            "userId",
            "goodsId",
            score="strength",
        )
        scores = aggregate_by(
            union(unseen, *previous_results), "userId", "goodsId", score="max(score)"
        )
        recommendations = materialize(
            top_n_per_key(scores, ["userId"], "score DESC, goodsId", places, "rec_rank")
        )
        score_thresholds = project(
            recommendations.filter(f"rec_rank = {places}"), "userId", bar="score"
        )
        frontier = join_skewed(
            candidates.filter(f"place = {depth} AND place < needed"),
            score_thresholds,
            ["userId"],
            "left",
        )
        anchors, metrics = materialize_measured(
            frontier.filter("bar IS NULL OR strength >= bar").select(*anchors.columns),
            open="count(*)",
        )
        if not metrics["open"]:
            return (
                recommendations.select("userId", "rec_rank", "goodsId", "score"),
                fetched_count,
            )
        previous_results = [recommendations]
        previous_depth = depth
        depth = 2 * depth


def _rank_neighbours(views: DataFrame, viewed_goods: DataFrame) -> DataFrame:
    """Return ``(anchor, place, goodsId, strength)``, ranking products by their share of the anchor's transitions.

    Anchor 0 is a sentinel that ranks all products by popularity, down-weighted to serve as a fallback.
    """
    transitions = count_goods_transitions(views).filter("source IS NOT NULL")
    symmetric_edges = project(
        transitions,
        "weight",
        "stack(2, source, target, target, source) AS (anchor, goodsId)",
    )
    edges = union(
        symmetric_edges, project(viewed_goods, "goodsId", anchor="0L", weight="1L")
    )
    edges = materialize(aggregate_by(edges, "anchor", "goodsId", weight="sum(weight)"))
    # Smooth by subtracting 0.5 from the count and adding 10 to the total, so one chance transition cannot score highly.
    strength_expr = "IF(anchor = 0, 0.1D, 1D) * (weight - 0.5D) / (total + 10)"
    neighbours = extend(
        join_skewed(
            edges, aggregate_by(edges, "anchor", total="sum(weight)"), ["anchor"]
        ),
        strength=strength_expr,
    )
    bucket_expr = (
        f"pmod(hash(goodsId), {_NEIGHBOUR_BUCKETS}) - weight * {_NEIGHBOUR_BUCKETS}"
    )
    ranked = with_running_aggregates(
        neighbours, ["anchor"], "goodsId", bucket_expr, place=("sum", "1")
    )
    return materialize(ranked.select("anchor", "place", "goodsId", "strength"))
