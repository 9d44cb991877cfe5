"""Store a corpus as numbered blocks, so any byte or word can be addressed by block ID and offset.

The substring operators scan each text several times and join results back to it. Block addressing keeps
those results small, and the blocks are shuffled in compressed form.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.frames import extend
from tillhouse.llm.arrays import iter_slices, unpack
from tillhouse.llm.corpus import store, total

BLOCK_BYTES_SETTING = "spark.tillhouse.textBlockBytes"
_DEFAULT_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class Block:
    """A numbered batch of complete input rows."""

    number: int
    rows: pa.RecordBatch

    @property
    def texts(self) -> pa.Array:
        """The ``text`` column as a string array."""
        return self.rows["text"].cast(pa.string())


@dataclass(frozen=True)
class Blocks:
    """A ``(block, text_bytes, content)`` DataFrame, with the schema and original column names of its serialized rows."""

    stored: DataFrame
    schema: StructType
    names: list[str]

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Blocks":
        """Store documents in blocks of about ``spark.tillhouse.textBlockBytes``. A larger text gets its own block."""
        block_bytes = int(
            docs_df.sparkSession.conf.get(
                BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)
            )
        )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = Block(0, batch).texts
                for row_slice in iter_slices(texts, block_bytes):
                    data, _ = unpack(texts[row_slice])
                    yield pa.record_batch(
                        {
                            "text_bytes": [len(data)],
                            "content": [_serialize_rows(batch[row_slice])],
                        }
                    )

        known_columns = {"doc_id": "doc_id", "text": "text"}
        renamed_df = docs_df.toDF(
            *(
                known_columns.get(name.lower(), f"other{index}")
                for index, name in enumerate(docs_df.columns)
            )
        )
        blocks_df = renamed_df.mapInArrow(
            serialize_blocks, "text_bytes bigint, content binary"
        )
        return cls(
            store(extend(blocks_df, block="monotonically_increasing_id()")),
            renamed_df.schema,
            docs_df.columns,
        )

    def text_bytes(self) -> int:
        """Return the total size of all texts in bytes."""
        return total(self.stored, "text_bytes")

    def scan(self, block_fn: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``block_fn`` to each block and return the results as a DataFrame."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from block_fn(_load(batch, row_index)).to_batches()

        return self.stored.mapInArrow(map_blocks, schema)

    def revisit(
        self,
        other_df: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``block_fn`` to each block and its matching rows."""

        def process_cogroup(block_table: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return block_fn(_load(block_table, 0), matching_rows)

        return (
            self.stored.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def apply_spans(
        self,
        spans_df: DataFrame,
        result_fn: Callable[[pa.Array, np.ndarray, np.ndarray], pa.StructArray],
        result_type: str,
        output: str,
    ) -> DataFrame:
        """Return the input rows with ``output`` computed by ``result_fn`` from their texts and ``(block, start, end)`` spans."""

        def build_result(block: Block, block_spans: pa.Table) -> pa.Table:
            result = result_fn(
                block.texts,
                block_spans["start"].to_numpy(),
                block_spans["end"].to_numpy(),
            )
            return pa.table({"row": block.rows.to_struct_array(), "result": result})

        schema = (
            StructType()
            .add("row", self.schema)
            .add("result", DataType.fromDDL(result_type))
        )
        result_df = self.revisit(
            spans_df.select("block", "start", "end"), build_result, schema
        )
        passthrough_columns = [
            (field, name)
            for field, name in zip(self.schema.names, self.names, strict=True)
            if name != output
        ]
        return result_df.select(
            *(F.col("row")[field].alias(name) for field, name in passthrough_columns),
            F.col("result").alias(output),
        )


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _load(serialized_blocks: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    batch = pa.ipc.open_stream(
        serialized_blocks["content"][row_index].as_py()
    ).read_next_batch()
    return Block(serialized_blocks["block"][row_index].as_py(), batch)
