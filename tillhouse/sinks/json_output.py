"""Append-only JSON Lines sinks with one directory per batch and up to 1,000 batches per parent directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import empty, project
from tillhouse.functions.json_text import to_json_line
from tillhouse.schemas import Columns, ddl
from tillhouse.settings import Endpoint
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.folder import Folder, WorkFolder

_BATCHES_PER_FOLDER = 1000


class JsonOutput:
    """A sink that publishes each batch atomically as plain text files that any consumer can read.

    If ``forward`` specifies a Kafka topic, each batch is sent there first. File output is
    exactly-once; Kafka delivery is at-least-once, as a batch may be resent after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Columns,
        forward: Endpoint | None = None,
    ):
        self.layout = schema
        self._spark, self._forward = spark, forward
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all published rows."""
        return self._load("json", self.layout, self._whole())

    def read_after(
        self, progress: Mapping[str, int]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Read incrementally, returning the rows published since ``progress`` and the updated progress.

        ``progress`` maps each stream to the last batch read; pass an empty mapping on the first call.
        Parent directories that contain only older batches are skipped without being listed.
        """
        new_progress, paths = dict(progress), []
        for group_dir in self._folder.names():
            stream, _, first_batch = group_dir.rpartition("-from-")
            last_read_batch = progress.get(stream, -1)
            if stream and int(first_batch) + _BATCHES_PER_FOLDER - 1 > last_read_batch:
                for batch_dir in self._folder.names(group_dir):
                    if (
                        batch_number := int(batch_dir.removeprefix("batch-"))
                    ) > last_read_batch:
                        paths.append(self._folder / f"{group_dir}/{batch_dir}")
                        new_progress[stream] = batch_number
        return self._load("json", self.layout, paths), new_progress

    def lines(self) -> DataFrame:
        """Read the published lines as raw text in a ``value`` column."""
        return self._load("text", {"value": "string"}, self._whole())

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been published."""
        return self._folder.holds(_batch_path(batch))

    def adopt(self, staged_path: str, batch: BatchId) -> None:
        """Publish a fully written staging directory as ``batch``."""
        if self._forward:
            writer = self._spark.read.text(staged_path).write.mode("append")
            writer.save(
                format=self._forward.format,
                topic=self._forward.location,
                **self._forward.options,
            )
        self._folder.adopt(staged_path, _batch_path(batch))

    def _whole(self) -> list[str]:
        return [self._folder.path] if self._folder.holds("") else []

    def _load(self, file_format: str, schema: Columns, paths: list[str]) -> DataFrame:
        if not paths:
            return empty(self._spark, schema)
        return self._spark.read.load(
            paths, file_format, ddl(schema), recursiveFileLookup=True
        )


def publish(
    df: DataFrame, routes: Mapping[str, JsonOutput], batch: BatchId, staging_path: str
) -> None:
    """Append each row to the output of the first matching condition in ``routes``.

    All outputs are written in a single pass over ``df``. Outputs that already contain the batch are skipped,
    so it is safe to retry after a failure. ``staging_path`` must be on the same file system as the outputs.
    """
    outputs = list(routes.values())
    route_cases = " ".join(
        f"WHEN {condition} THEN {index}" for index, condition in enumerate(routes)
    )
    json_cases = " ".join(
        f"WHEN {condition} THEN {to_json_line(output.layout)}"
        for condition, output in routes.items()
    )
    routed_df = project(
        df,
        value=f"CASE {json_cases} END",
        route=f"explode(array(CASE {route_cases} END))",
    )
    with WorkFolder(df.sparkSession, staging_path) as staging_dir:
        routed_df.filter("route IS NOT NULL").write.partitionBy("route").text(
            staging_dir / "lines"
        )
        for index, output in enumerate(outputs):
            if staging_dir.holds(f"lines/route={index}") and not output.holds(batch):
                output.adopt(staging_dir / f"lines/route={index}", batch)


def _batch_path(batch: BatchId) -> str:
    first_batch = batch.number - batch.number % _BATCHES_PER_FOLDER
    return f"{batch.stream}-from-{first_batch:010d}/batch-{batch.number:010d}"
