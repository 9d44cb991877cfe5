"""Positional inverted index with phrase and proximity search, implemented entirely in Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.text import lower_ascii
from tillhouse.llm.corpus import select_keyed_text, is_small, lookup, store
from tillhouse.operators.keyed import join_skewed

_SEPARATOR_PATTERN = r"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_DOCUMENT_KEY = "struct(doc_id, digest)"
_CANDIDATE_COLUMNS = ("phrase", "length", "document", "start")


def explode_terms(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``text`` into one row per word, with ``passthrough_cols``, ``position`` and ``term``.

    A word is a run of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
    """
    words = project(
        df,
        *passthrough_cols,
        f"posexplode(array_remove(split(text, '{_SEPARATOR_PATTERN}'), '')) AS (position, word)",
    )
    lowercase_expr = (
        f"IF(length(word) = octet_length(word), lower(word), {lower_ascii('word')})"
    )
    return project(words, *passthrough_cols, "position", term=lowercase_expr)


@dataclass(frozen=True)
class PhraseIndex:
    """Index of materialized ``postings``, with one ``(doc_id, digest, position, term)`` row per word in the corpus.

    The index is partitioned by document. Each file holds the postings for one part of the corpus, so
    building it requires no shuffle and a frequent term's posting list is spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index every word in ``docs``, writing to scratch storage or persisting to the new directory ``path``.

        Files in a persistent index are clustered by term. A scratch index streams postings to disk unsorted:
        posting lists are fetched by joining on the term, and sorting would buffer all of a task's words.
        """
        postings = explode_terms(select_keyed_text(docs), "doc_id", "digest")
        if path is None:
            return cls(store(postings))
        clustered_postings = (
            extend(postings, list="hash(term)")
            .sortWithinPartitions("list")
            .drop("list")
        )
        clustered_postings.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each document with at least one word."""
        return aggregate_by(
            self.postings, "doc_id", "digest", n_words="max(position) + 1L"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``: distinct rows of a ``phrase`` key and a non-empty ``terms`` array.

        With ``slop`` 0, terms must be consecutive and in order. Otherwise each may be up to ``slop``
        words from its expected position relative to the rarest term. The result contains ``phrase``,
        ``doc_id``, ``digest``, and the ``first`` and ``last`` positions of the matched words.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are intersected
        with the second-rarest posting list first, so only a few need checking against the remaining lists.
        """
        query_terms = self._slots(phrases)
        rarest_terms = store(query_terms.filter("rarity = 1"))
        candidates = project(
            lookup(self.postings, rarest_terms, ["term"], "digest, doc_id, position"),
            "phrase",
            "length",
            document=_DOCUMENT_KEY,
            start="position - offset",
            first="position",
            last="position",
        )
        partial_matches = self._intersect(
            store(candidates),
            query_terms.filter("rarity = 2"),
            "least(length - 1, 1)",
            slop,
        )
        full_matches = self._intersect(
            partial_matches,
            query_terms.filter("rarity > 2"),
            "greatest(length - 2, 0)",
            slop,
        )
        return full_matches.select("phrase", "document.*", "first", "last")

    def _slots(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and ``rarity`` rank (1 is the rarest)."""
        query_terms = store(
            project(
                phrases,
                "phrase",
                "posexplode(terms) AS (offset, term)",
                length="size(terms)",
            )
        )
        postings = self._postings_of(store(query_terms.select("term").distinct()))
        frequencies = aggregate_by(postings, "term", frequency="count(*)")
        rarity_expr = "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, offset)"
        return store(
            extend(
                join_skewed(query_terms, frequencies, ["term"], "left"),
                rarity=rarity_expr,
            ).drop("frequency")
        )

    def _intersect(
        self,
        candidates: DataFrame,
        query_terms: DataFrame,
        required_count_expr: str,
        slop: int,
    ) -> DataFrame:
        """Keep candidates with the required number of ``query_terms`` within ``slop`` of their expected positions."""
        query_terms = store(query_terms.select("phrase", "offset", "term"))
        expected_positions = project(
            lookup(candidates, query_terms, ["phrase"], "document, start"),
            *_CANDIDATE_COLUMNS,
            "offset",
            "term",
            position=f"explode(sequence(start + offset - {slop}, start + offset + {slop}))",
        )
        terms = query_terms.select("term").distinct()
        digests = candidates.select("document.digest").distinct()
        postings = project(
            self._postings_of(store(digests), store(terms)),
            "term",
            "position",
            document=_DOCUMENT_KEY,
        )
        matches = extend(
            expected_positions.join(postings, ["document", "position", "term"]),
            first="position",
            last="position",
        )
        match_counts = aggregate_by(
            union(candidates, matches),
            *_CANDIDATE_COLUMNS,
            first="min(first)",
            last="max(last)",
            in_place="count(DISTINCT offset)",
        )
        return store(
            match_counts.filter(f"in_place = {required_count_expr}").drop("in_place")
        )

    def _postings_of(self, *filter_dfs: DataFrame) -> DataFrame:
        """Prefilter postings before any shuffle, using the materialized ``filter_dfs`` small enough to broadcast."""
        postings = self.postings
        for filter_df in filter(is_small, filter_dfs):
            postings = postings.join(
                filter_df.hint("broadcast"), filter_df.columns, "semi"
            )
        return postings
