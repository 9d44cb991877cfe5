"""Short text classification. Features are character n-grams because most texts are Chinese and have no spaces."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.functions.times import to_epoch_seconds
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.operators.keyed import join_skewed, latest_per_key
from tillhouse.plans.shop_data import ShopData
from tillhouse.sinks.scratch import materialize_measured

_HASHED_FEATURES = 2**16
_SMOOTHING = 0.05
# Pseudo-count added to each n-gram's total, so that n-grams seen only once or twice carry little weight.
_UNCERTAINTY_FACTOR = 3


def review_complaint_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Score reviews on or after ``cutoff`` by complaint probability, so that support can triage them.

    Trains Naive Bayes on earlier reviews, labelling those with one or two stars as complaints. The full
    review text is the only input. Features are hashed, so the model size does not grow with the data.
    """
    reviews = project(
        ShopData(spark, data_dir).reviews().filter("starScore BETWEEN 1 AND 5"),
        "msg_id",
        "comments",
        complaint="starScore <= 2",
        train=f"timestamp < {to_epoch_seconds(cutoff) * 1000}",
    )
    reviews, metrics = materialize_measured(
        reviews, base_rate="coalesce(avg(IF(train, int(complaint), NULL)), 0)"
    )
    if metrics["base_rate"] in (0, 1):
        return project(
            reviews.filter("NOT train"),
            "msg_id",
            "complaint",
            score=f"{metrics['base_rate']}D",
        )

    hashing_tf = HashingTF(
        inputCol="runs", outputCol="features", numFeatures=_HASHED_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(
        extend(
            reviews, runs=_char_ngrams("comments", 1, 2, 3), label="double(complaint)"
        )
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(features_df.filter("train"))
    scored = model.transform(features_df.filter("NOT train"))
    return scored.select(
        "msg_id", "complaint", vector_to_array("probability")[1].alias("score")
    )


def goods_category_suggest(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Predict a top-level category from the name of each product whose category path is broken.

    Each character bigram votes for its most frequent category, weighted by the fourth power of that
    category's share, so one distinctive noun outweighs noise from brand names and model numbers.
    An empty token is added to every name so that the largest category acts as the fallback.

    One in ``folds`` of the labelled products is held out of training and also returned, to measure accuracy.
    """
    label_col = "goodsFirstCatId"
    train_condition = f"({label_col} IS NOT NULL AND goodsId % {folds} != 0)"
    goods = ShopData(spark, data_dir).goods_by_top_category()
    bigrams = extend(
        goods, piece=f"explode(array_union({_char_ngrams('goodsName', 2)}, array('')))"
    )
    # Integer weights make the sum order-independent, so identical names get identical suggestions.
    bigram_votes = aggregate_by(
        aggregate_by(
            bigrams.filter(train_condition), "piece", label_col, names="count(*)"
        ),
        "piece",
        suggested_cat=f"max(struct(names, {label_col})).{label_col}",
        weight=f"bigint(1e9 * pow(max(names) / (sum(names) + {_UNCERTAINTY_FACTOR}), 4))",
    )
    goods_votes = join_skewed(
        bigrams.filter(f"NOT {train_condition}"), bigram_votes, ["piece"], "left"
    )
    category_scores = aggregate_by(
        goods_votes, "goodsId", label_col, "suggested_cat", weight="sum(weight)"
    )
    return latest_per_key(category_scores, ["goodsId"], "weight", "suggested_cat").drop(
        "weight"
    )


def _char_ngrams(text_col: str, *lengths: int) -> str:
    """Build a SQL expression for the array of all lowercase character n-grams of the given lengths."""
    lower_expr = f"lower(coalesce({text_col}, ''))"
    ngram_exprs = (
        f"regexp_extract_all({lower_expr}, '(?s)(?=(.{{{length}}})).', 1)"
        for length in lengths
    )
    return f"concat({', '.join(ngram_exprs)})"
