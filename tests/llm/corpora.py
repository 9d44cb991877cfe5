"""Small test corpora. All of their texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.anchors import BUCKET_BYTES_SETTING
from tillhouse.llm.blocks import BLOCK_BYTES_SETTING
from tillhouse.llm.corpus import BROADCAST_BYTES_SETTING
from tillhouse.operators.keyed import ROWS_PER_SALT_SETTING

Document = tuple[int | None, str | None]

# Low thresholds force small inputs onto the large-scale code paths: no broadcast, salted keys, oversized buckets.
_LARGE_CORPUS_CONF = {
    BROADCAST_BYTES_SETTING: 0,
    ROWS_PER_SALT_SETTING: 5,
    BLOCK_BYTES_SETTING: 3000,
    BUCKET_BYTES_SETTING: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Names that the operators use for their intermediate columns and result fields.
CONFLICTING_COLUMNS = (
    "digest",
    "row",
    "result",
    "block",
    "label",
    "key",
    "_facts",
    "_lines",
    "_salt",
    "kept",
    "start",
    "a.b",
)


def as_if_huge(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in _LARGE_CORPUS_CONF.items():
        session.conf.set(name, value)
    return session


def prose(rng: random.Random, n_words: int, max_syllables: int = 4) -> str:
    syllables = ("ka", "lo", "mi", "Tu", "ré", "sen", "ß", "do", "É", "wi", "字", "7")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    )


def generate_edge_case_corpus(seed: int = 1) -> list[Document]:
    """Generate exact and near duplicates, shared lines and passages, repetitive texts and edge-case rows."""
    rng = random.Random(seed)
    passage = prose(rng, 90).split()
    boilerplate = "All Rights Kept."
    original = prose(rng, 400)
    texts: list[str | None] = [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "Two WORDS",
        "a\x00b c d\x85e \U0001f600",
    ]
    texts += (
        [original] * 3
        + [f"{original} {prose(rng, 1)}" for _ in range(8)]
        + [original.upper()]
    )
    texts += [
        "la " * 300,
        "tick tock " * 40,
        "\n".join([prose(rng, 12)] * 4),
        "x" * 500,
        "<|endoftext|> it's #1 * 50%",
    ]
    for i in range(30):
        start = rng.randrange(50)
        excerpt = rng.choice([" ", "  ", "\t", "\n"]).join(
            passage[start : start + rng.randint(30, 40)]
        )
        variant = rng.choice([boilerplate, boilerplate.upper(), f"  {boilerplate}\r"])
        texts.append(
            f"{prose(rng, rng.randint(0, 60))} {excerpt} {prose(rng, 25)}"
            + f"\n{variant}" * (i % 3)
        )
    texts.append("\n".join(prose(rng, 15, 6) for _ in range(2000)))
    ids = rng.sample(range(-5, 3 * len(texts)), len(texts))
    docs = list(zip(ids, texts, strict=True))
    duplicate_doc = (1000, f"{prose(rng, 70)}\n{boilerplate}")
    shared_text = prose(rng, 50)
    docs += [
        duplicate_doc,
        duplicate_doc,
        (1001, f"{shared_text} left"),
        (1001, f"right {shared_text}"),
    ]
    return [*docs, (None, original), (None, prose(rng, 40))]


def create_documents_df(
    spark: SparkSession, docs: Sequence[Document], add_conflicting: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame with a ``place`` row index, metadata and conflicting column names."""
    texts = [text for _, text in docs]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [("en", "de", None)[i % 3] for i in range(len(docs))], pa.string()
        ),
        "source": pa.nulls(len(docs), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        "place": pa.array(range(len(docs)), pa.int64()),
    }
    columns |= {
        name: pa.array([name] * len(docs), pa.string())
        for name in CONFLICTING_COLUMNS
        if add_conflicting
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def results(input_df: DataFrame, output_df: DataFrame) -> list[dict]:
    """Collect the column an operator appended, in row order, after asserting the input columns are unchanged."""
    table = output_df.toArrow().sort_by("place")
    assert table.column_names[:-1] == input_df.columns
    assert (
        table.select(input_df.columns).to_pylist()
        == input_df.toArrow().sort_by("place").to_pylist()
    )
    return table.column(-1).to_pylist()


def load_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_labeled_rows(scored_df: DataFrame, data_dir: str) -> list[dict]:
    """Inner-join the scored rows with their labels on ``doc_id`` and collect the result."""
    return (
        scored_df.toArrow()
        .join(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", join_type="inner")
        .to_pylist()
    )
