"""Reviews enriched with the goods name and shop ID."""

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.times import format_epoch_seconds
from tillhouse.plans.lookups import Lookup, id_or_zero, text_or_empty
from tillhouse.plans.screening import to_validated_messages
from tillhouse.schemas import GOODS, WIDE_COMMENT


def transform_comments(
    reviews: DataFrame, lookup: Lookup, time_zone: str = "UTC"
) -> DataFrame:
    """Transform parsed review messages into 10 output fields. Reviews of unknown goods are kept, with shop ID 0."""
    return to_validated_messages(
        lookup(reviews, GOODS, parse_canonical_id("goodsId"), "goods"),
        WIDE_COMMENT,
        createTime=format_epoch_seconds("timestamp div 1000", time_zone),
        goodsName=text_or_empty("goods"),
        shopId=id_or_zero("goods", "shopId"),
    )
