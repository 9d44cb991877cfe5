"""Test helper for loading a warehouse in incremental batches."""

from tests.shop import Shop, write_rows
from tillhouse.settings import Endpoint
from tillhouse.streaming.warehouse import Warehouse


class IncrementalFeed:
    """Publishes the rows added to a shop since the previous batch to a warehouse's input topics."""

    def __init__(self, spark, base_dir, *topics, **settings):
        self.shop = Shop.with_catalogue()
        self._folder = base_dir
        self._sent = dict.fromkeys(topics, 0)
        inputs = {topic: Endpoint(str(base_dir / topic)) for topic in topics}
        self.warehouse = Warehouse.over(
            spark, self.shop.write(base_dir), inputs=inputs, retries=0, **settings
        )

    def deliver(self):
        for topic, offset in self._sent.items():
            if new_rows := self.shop.tables[topic][offset:]:
                staging_path = self._folder / topic / "_draft"
                write_rows(staging_path, topic, new_rows)
                staging_path.rename(staging_path.with_name(f"{offset}.parquet"))
                self._sent[topic] += len(new_rows)
        return self.warehouse
