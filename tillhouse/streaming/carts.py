"""Streaming deduplication of cart events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend
from tillhouse.operators.keyed import deduplicate_stream
from tillhouse.plans.screening import REJECT, to_validated_messages
from tillhouse.schemas import columns
from tillhouse.sources.events import parse_carts
from tillhouse.streaming.job import DetailJob
from tillhouse.streaming.warehouse import Warehouse


class CartDedupJob(DetailJob):
    """Publishes deduplicated add-to-cart events, with ``addTime`` in epoch milliseconds.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every event.
    """

    name = "cart_adds_once"
    layout = columns(
        "goodsId string, userId string, count int, guid string, addTime bigint, ip string"
    )
    uses_state_store = True

    def stream(self) -> DataFrame:
        validated_df = to_validated_messages(
            parse_carts(self.warehouse.topic("cart_events")), self.layout
        )
        # Rejected rows keep their position so none are dropped; valid events are deduplicated on content alone.
        keyed_df = extend(
            validated_df.drop("record"), position="IF(reason IS NULL, NULL, position)"
        )
        return extend(
            deduplicate_stream(keyed_df), record=f"CAST(NULL AS {REJECT['record']})"
        )

    def adds(self) -> DataFrame:
        """Return the published events, with ``addTime`` converted to the timestamp column ``added_at``."""
        return extend(
            self.output.read(), addTime="timestamp_millis(addTime)"
        ).withColumnRenamed("addTime", "added_at")


def stream_cart_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate add-to-cart events, regardless of how often or how late they are redelivered.

    Two messages are duplicates if their six parsed fields are equal, ignoring key order, whitespace
    and whether numbers are quoted.
    """
    return CartDedupJob(Warehouse.over(spark, data_dir)).catch_up().adds()
