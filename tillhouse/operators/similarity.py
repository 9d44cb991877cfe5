"""An exact Jaccard self-join by prefix filtering (Xiao et al., 2008; Wang et al., 2012)."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.operators.keyed import join_skewed
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.sinks.scratch import materialize

_ORDER_BUCKETS = 256


def similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return similar pairs as ``(a, b, shared, similarity)`` with a < b, given ``(owner, element)`` rows.

    Each set's elements are sorted by ascending frequency. Two similar sets must then share an element
    near the start of both lists, so only those prefixes are joined. This keeps the most frequent
    elements, which would pair every set with every other, out of candidate generation. Candidates
    are verified against the full sets.
    """
    ranked = _rank_by_rarity(members, min_size)
    candidates = _candidate_pairs(ranked, Fraction(str(threshold)))
    candidate_elements = join_skewed(
        candidates, project(ranked, "element", small="owner"), ["small"]
    )
    shared_elements = candidate_elements.join(
        project(ranked, "element", large="owner"), ["large", "element"], "semi"
    )
    return project(
        aggregate_by(
            shared_elements, "small", "large", "needed", "sizes", shared="count(*)"
        ).filter("shared >= needed"),
        a="least(small, large)",
        b="greatest(small, large)",
        shared="shared",
        similarity="shared / (sizes - shared)",
    )


def _rank_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's elements by ascending frequency and keep those that occur in more than one set.

    ``size`` is the set size and ``rest`` is the number of elements ranked after the current one.
    """
    members = materialize(members.select("owner", "element").distinct())
    sizes = aggregate_by(members, "owner", size="count(*)").filter(
        f"size >= {min_size}"
    )
    frequencies = aggregate_by(members, "element", degree="count(*)")
    joined = join_skewed(
        join_skewed(members, sizes, ["owner"]), frequencies, ["element"]
    )
    order_bucket = f"degree * {_ORDER_BUCKETS} + pmod(hash(element), {_ORDER_BUCKETS})"
    ranked = with_running_aggregates(
        joined, ["owner"], "element", order_bucket, place=("sum", "1")
    )
    return materialize(
        project(
            ranked.filter("degree > 1"), "owner", "element", "size", rest="size - place"
        )
    )


def _candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``(small, large)`` set pairs that can still reach the minimum overlap, ``needed``."""

    def select_prefixes(side: str, min_overlap: str) -> DataFrame:
        prefix = ranked.filter(
            f"rest >= {min_overlap} - {_min_prefix_matches(min_overlap)}"
        )
        return project(
            prefix,
            "element",
            **{side: "owner", f"{side}_size": "size", f"{side}_rest": "rest"},
        )

    overlap_ratio = threshold / (1 + threshold)
    small = select_prefixes("small", _ceil_fraction("2 * size", overlap_ratio))
    large = select_prefixes("large", _ceil_fraction("size", threshold))
    matches = extend(
        join_skewed(small, large, ["element"]),
        needed=_ceil_fraction("small_size + large_size", overlap_ratio),
    ).filter(
        "(small_size < large_size OR small_size = large_size AND small < large)"
        f" AND least(small_rest, large_rest) >= needed - {_min_prefix_matches('needed')}"
    )
    match_counts = aggregate_by(
        matches,
        "small",
        "large",
        "needed",
        "small_size + large_size AS sizes",
        meetings="count(*)",
    )
    return match_counts.filter(f"meetings >= {_min_prefix_matches('needed')}")


def _ceil_fraction(count: str, fraction: Fraction) -> str:
    """Return SQL for ``ceil(count * fraction)`` using integer arithmetic."""
    return f"(({count}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"


def _min_prefix_matches(min_overlap: str) -> str:
    """Return SQL for the number of prefix elements that two sets must share.

    Requiring two matches over slightly longer prefixes reduces false positives.
    """
    return f"IF({min_overlap} >= 5, 2, 1)"
