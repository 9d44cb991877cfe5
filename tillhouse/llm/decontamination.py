"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import project, aggregate_by, union
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_EXPRS,
    TEXT_EXPR,
    attach,
    lookup,
    store,
    make_unique_column_name,
)
from tillhouse.llm.phrase_index import PhraseIndex, explode_terms


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
    output: str = "contamination",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items ``(item_id, text)``.

    Each sliding window of ``window_words`` words in an item is matched as a phrase, either exactly or within
    ``slop``. A shorter item yields one window, and an item without words yields none. Pass a prebuilt
    ``index`` of ``docs_df`` to reuse it across benchmarks.

    ``output`` contains ``n_words``, ``n_hit`` (words covered by any match), ``items`` (matched item IDs as
    sorted strings) and ``contaminated``. A null text has no words. Duplicate documents get the same result,
    duplicate items count once, and an item with a null ID counts toward ``n_hit`` but is omitted from ``items``.
    """
    index = index or PhraseIndex.build(docs_df)
    windows_df = store(_build_benchmark_windows(benchmark_df, window_words))
    matches_df = index.search(windows_df.select("phrase", "terms").distinct(), slop)
    matched_words_df = project(
        matches_df, *DOCUMENT_KEY_EXPRS, position="explode(sequence(first, last))"
    ).distinct()
    phrase_items_df = store(windows_df.select("phrase", "item").distinct())
    matched_items_df = lookup(
        matches_df.select("phrase", *DOCUMENT_KEY_EXPRS).distinct(),
        phrase_items_df,
        ["phrase"],
        "doc_id, digest",
    )
    partial_stats_df = union(
        index.lengths(),
        aggregate_by(matched_words_df, *DOCUMENT_KEY_EXPRS, n_hit="count(*)"),
        matched_items_df.select(*DOCUMENT_KEY_EXPRS, "item").distinct(),
    )
    stats_df = aggregate_by(
        partial_stats_df,
        *DOCUMENT_KEY_EXPRS,
        n_words="max(n_words)",
        n_hit="max(n_hit)",
        items="collect_list(item)",
    )
    stats = F.col(output)
    n_hit = F.coalesce(stats.n_hit, F.lit(0))
    result = F.struct(
        F.coalesce(stats.n_words, F.lit(0)).alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.coalesce(stats["items"], F.array().cast("array<string>"))).alias(
            "items"
        ),
        (n_hit > 0).alias("contaminated"),
    )
    return attach(docs_df, store(stats_df), output).withColumn(output, result)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, including null texts and duplicate rows.

    Word and item statistics are skipped, and only matched documents are joined back to the corpus.
    """
    index = index or PhraseIndex.build(docs_df)
    matches_df = index.search(
        _build_benchmark_windows(benchmark_df, window_words)
        .select("phrase", "terms")
        .distinct(),
        slop,
    )
    contaminated_df = store(
        aggregate_by(matches_df, *DOCUMENT_KEY_EXPRS, matches="count(*)")
    )
    match_col = make_unique_column_name(docs_df)
    return (
        attach(docs_df, contaminated_df, match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return one ``(item, phrase, terms)`` row per sliding window of each benchmark item."""
    items_df = project(
        benchmark_df,
        item="CAST(item_id AS string)",
        digest=DOCUMENT_KEY_EXPRS["digest"],
        text=TEXT_EXPR,
    )
    ordered_terms_expr = "sort_array(collect_set(struct(position, term))).term"
    tokenized_df = aggregate_by(
        explode_terms(items_df, "item", "digest"),
        "item",
        "digest",
        words=ordered_terms_expr,
    )
    last_start_expr = f"greatest(1, size(words) - {window_words - 1})"
    window_starts_df = project(
        tokenized_df, "item", "words", first=f"explode(sequence(1, {last_start_expr}))"
    )
    terms_expr = f"slice(words, first, {window_words})"
    return project(
        window_starts_df,
        "item",
        phrase=f"array_join({terms_expr}, ' ')",
        terms=terms_expr,
    )
