"""Exact co-occurrence counts for items in baskets of any size.

Pairs are fully enumerated only in small baskets, where the number of pairs per item is bounded.
Large baskets use prefix filtering: two items that share n baskets must share one that is not among
the n - 1 largest of both. Pair generation therefore skips baskets that are among the largest of both
items, so a single wholesale order generates no pairs. The rest of each large basket is split into
blocks of items, and the block pairs are distributed over a partition count that scales with the pair count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.operators.keyed import join_skewed, top_n_per_key
from tillhouse.sinks.scratch import materialize, materialize_measured

SMALL_BASKET = 64
_BLOCK_ITEMS = 256
_PAIRS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Baskets:
    """Materialized ``(item, basket, size, support)`` rows for items in at least ``min_count`` baskets."""

    members: DataFrame
    count: int
    min_count: int
    small: int
    has_large: bool

    @classmethod
    def of(
        cls, df: DataFrame, min_count: int, size_threshold: int = SMALL_BASKET
    ) -> "Baskets":
        """Build from ``(item, basket)`` rows. ``size_threshold`` selects the algorithm and does not affect results."""
        members = materialize(df.select("item", "basket").distinct())
        basket_sizes, metrics = materialize_measured(
            aggregate_by(members, "basket", size="count(*)"),
            baskets="count(*)",
            large=f"count_if(size > {size_threshold})",
        )
        frequent_items = aggregate_by(members, "item", support="count(*)").filter(
            f"support >= {min_count}"
        )
        frequent_members = join_skewed(
            join_skewed(members, frequent_items, ["item"]), basket_sizes, ["basket"]
        )
        return cls(
            materialize(frequent_members),
            metrics["baskets"],
            min_count,
            size_threshold,
            metrics["large"] > 0,
        )

    def supports(self) -> DataFrame:
        """Return ``(item, support)``, where support is the number of baskets containing the item."""
        return self.members.select("item", "support").distinct()

    def frequent_pairs(self) -> DataFrame:
        """Return ``(a, b, together)`` with a < b for all pairs that share at least ``min_count`` baskets."""
        if self.has_large:
            return self._frequent_among(self._large(), self._small_pairs())
        return self._small_pairs().filter(f"together >= {self.min_count}")

    def top_partners(self, limit: int) -> DataFrame:
        """Return each item's top co-occurring items as ``(item, other, together, rank)``, breaking ties by lowest ID."""
        pairs = (
            self._counted(self._best_proposals(limit))
            if self.has_large
            else self.frequent_pairs()
        )
        return top_n_per_key(
            _symmetrize_pairs(pairs), ["item"], "together DESC, other", limit, "rank"
        )

    def frequent_sets(self) -> DataFrame:
        """Return ``(items, together)`` for all itemsets of size two or more in at least ``min_count`` baskets.

        Each iteration extends itemsets by one item, following frequent pairs in ascending order of support.
        A best seller therefore comes last in its itemsets and is never extended.
        """
        supports = self.supports()
        pairs = join_skewed(
            self.frequent_pairs(),
            project(supports, a="item", support_a="support"),
            ["a"],
        )
        pairs = join_skewed(
            pairs, project(supports, b="item", support_b="support"), ["b"]
        )
        extensions = materialize(
            project(
                pairs,
                "together",
                last="IF(support_a <= support_b, a, b)",
                item="IF(support_a <= support_b, b, a)",
            )
        )
        members = self.members.select("item", "basket")

        def extend_itemsets(occurrences: DataFrame) -> DataFrame:
            candidates = join_skewed(occurrences, extensions.drop("together"), ["last"])
            matched = candidates.join(members, ["item", "basket"], "semi")
            return project(
                matched, "basket", items="array_append(items, item)", last="item"
            )

        levels = [project(extensions, "together", items="array(last, item)")]
        occurrences = extend_itemsets(
            project(members, "basket", items="array(item)", last="item")
        )
        while True:
            occurrences = materialize(extend_itemsets(occurrences))
            counts = aggregate_by(occurrences, "items", together="count(*)").filter(
                f"together >= {self.min_count}"
            )
            itemsets, metrics = materialize_measured(counts, sets="count(*)")
            levels.append(itemsets)
            # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
            if metrics["sets"] < len(levels) + 2:
                return project(union(*levels), "together", items="sort_array(items)")
            occurrences = join_skewed(occurrences, itemsets, ["items"], "semi")

    def _large(self) -> DataFrame:
        return self.members.filter(f"size > {self.small}")

    def _small_pairs(self) -> DataFrame:
        small_baskets = self.members.filter(f"size <= {self.small}")
        pairs = project(small_baskets, "basket", a="item").join(
            project(small_baskets, "basket", b="item"), "basket"
        )
        return aggregate_by(pairs.filter("a < b"), "a", "b", together="count(*)")

    def _counted(self, candidates: DataFrame) -> DataFrame:
        """Count small-basket pairs and large-basket ``candidates`` across all baskets, keeping the frequent ones."""
        pairs = materialize(
            _sum_pair_counts(
                self._small_pairs(), project(candidates, "a", "b", together="0L")
            )
        )
        return _sum_pair_counts(
            pairs, count_shared_baskets(pairs, self._large())
        ).filter(f"together >= {self.min_count}")

    def _frequent_among(
        self, members: DataFrame, *extra_counts: DataFrame
    ) -> DataFrame:
        """Return frequent pairs, combining counts from the large baskets in ``members`` with ``extra_counts``."""
        largest_baskets = top_n_per_key(
            members, ["item"], "size DESC, basket", self.min_count - 1, "rank"
        )
        skipped_baskets = materialize(
            aggregate_by(largest_baskets, "item", spared="collect_list(basket)")
        )
        flagged_members = extend(
            join_skewed(members, skipped_baskets, ["item"], "left"),
            spared="array_contains(spared, basket) IS TRUE",
        )
        pairs = _sum_pair_counts(
            extend(block_pairs(flagged_members), together="1L"), *extra_counts
        )
        for side in "ab":
            pairs = join_skewed(
                pairs, skipped_baskets.toDF(side, f"spared_{side}"), [side], "left"
            )
        total_count_expr = (
            "together + coalesce(array_size(array_intersect(spared_a, spared_b)), 0)"
        )
        return project(pairs, "a", "b", together=total_count_expr).filter(
            f"together >= {self.min_count}"
        )

    def _best_proposals(self, limit: int) -> DataFrame:
        """Return candidate pairs that could rank in an item's top ``limit`` on large-basket counts alone.

        Items in exactly the same large baskets form an equivalence class. Only the lowest ``limit + 1``
        items of a class can win a tie, so class representatives are paired and then expanded to items.
        """
        large_baskets = self._large()
        fingerprint = "struct(sum(CAST(xxhash64(basket) AS decimal(20))), bit_xor(xxhash64(1, basket)))"
        item_classes = aggregate_by(
            large_baskets, "item", together="count(*)", class_id=fingerprint
        )
        item_classes = materialize(item_classes.filter(f"together >= {self.min_count}"))
        lowest_items = top_n_per_key(
            item_classes, ["class_id"], "item", limit + 1, "rank"
        )
        lowest_items = materialize(
            extend(lowest_items, leader="min(item) OVER (PARTITION BY class_id)")
        )
        representatives = lowest_items.filter("rank = 1")
        cross_class_pairs = self._frequent_among(
            large_baskets.join(representatives, "item", "semi")
        )
        class_pairs = union(
            _symmetrize_pairs(cross_class_pairs),
            project(representatives, "item", "together", other="item"),
        )
        expanded_pairs = join_skewed(
            class_pairs,
            project(lowest_items, other="leader", partner="item"),
            ["other"],
        )
        top_pairs = top_n_per_key(
            expanded_pairs, ["item"], "together DESC, partner", limit + 1, "rank"
        ).select("item", "partner")
        class_partners = top_pairs.join(representatives, "item").select(
            "class_id", "partner"
        )
        candidates = join_skewed(item_classes, class_partners, ["class_id"]).filter(
            "item != partner"
        )
        return project(
            candidates, a="least(item, partner)", b="greatest(item, partner)"
        )


def count_shared_baskets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(a, b, together)`` for the given pairs by scanning the baskets of the less frequent item."""
    degrees = aggregate_by(members, "item", degree="count(*)")
    pair_degrees = join_skewed(
        pairs.select("a", "b"), project(degrees, a="item", degree_a="degree"), ["a"]
    )
    pair_degrees = join_skewed(
        pair_degrees, project(degrees, b="item", degree_b="degree"), ["b"]
    )
    rarer_items = project(pair_degrees, "a", "b", item="IF(degree_a <= degree_b, a, b)")
    candidates = extend(
        join_skewed(rarer_items, members.select("item", "basket"), ["item"]),
        item="IF(item = a, b, a)",
    )
    return aggregate_by(
        join_skewed(candidates, members, ["item", "basket"], "semi"),
        "a",
        "b",
        together="count(*)",
    )


def block_pairs(members: DataFrame) -> DataFrame:
    """Generate each basket's ``(a, b)`` pairs with a blocked self-join, skipping those with ``spared`` set on both."""
    members, metrics = materialize_measured(
        members, pairs="coalesce(sum(IF(spared, 0, size)), 0)"
    )
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        metrics["pairs"] // _PAIRS_PER_TASK,
    )
    num_blocks = f"size div {_BLOCK_ITEMS} + 1"
    item_block = f"pmod(xxhash64(item), {num_blocks})"
    all_blocks = f"explode(sequence(0L, {num_blocks} - 1))"
    join_keys = ["basket", "one_block", "other_block"]
    left = project(
        members.filter("NOT spared"),
        "basket",
        one="item",
        one_block=item_block,
        other_block=all_blocks,
    )
    eligible_members = join_skewed(
        members,
        members.filter("NOT spared").select("basket").distinct(),
        ["basket"],
        "semi",
    )
    right = project(
        eligible_members,
        "basket",
        "spared",
        other="item",
        one_block=all_blocks,
        other_block=item_block,
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return project(
        pairs.filter("spared OR one < other"),
        a="least(one, other)",
        b="greatest(one, other)",
    )


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return aggregate_by(union(*counts), "a", "b", together="sum(together)")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return project(pairs, "together", "stack(2, a, b, b, a) AS (item, other)")
