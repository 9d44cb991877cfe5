"""Compare the generic operators with brute-force results on inputs skewed towards one key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.support import rows
from tillhouse.frames import aggregate_by
from tillhouse.operators.baskets import Baskets, block_pairs
from tillhouse.operators.graphs import ancestors, linked_groups
from tillhouse.operators.ordered import (
    aggregate_as_of,
    with_lag_lead,
    with_running_aggregates,
)
from tillhouse.operators.pagerank import compute_pagerank
from tillhouse.operators.ranges import RangeIndex
from tillhouse.operators.similarity import similar_sets
from tillhouse.operators.temporal import TemporalTable, find_hot_keys, build_versions
from tillhouse.sinks.scratch import materialize


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Return sorted (key, at, value) rows with unique timestamps."""
    return sorted(
        (chance.choice("aaaabc"), ts, chance.randint(-3, 3))
        for ts in chance.sample(range(1, 2000), 400)
    )


def create_series_df(spark, series):
    return spark.createDataFrame(series, "key string, at bigint, value bigint")


@pytest.mark.parametrize("stretches", [(), ("at div 50",), ("at div 10", "at div 200")])
def test_lag_lead_is_independent_of_bucketing(spark, series, stretches):
    result_df = with_lag_lead(
        create_series_df(spark, series), ["key"], "at", "struct(at)", *stretches
    )
    expected = []
    for key in "abc":
        timestamps = [ts for row_key, ts, _ in series if row_key == key]
        expected += [
            (key, *values)
            for values in zip(
                timestamps, [None, *timestamps], [*timestamps[1:], None], strict=False
            )
        ]
    assert (
        rows(
            result_df.selectExpr(
                "key", "at", "previous.at AS before", "following.at AS after"
            )
        )
        == expected
    )


@pytest.mark.parametrize("stretch", [None, "at div 50"])
def test_running_aggregates_are_independent_of_bucketing(spark, series, stretch):
    aggregations = {
        "total": ("sum", "value"),
        "seen": ("max", "IF(value = 3, at, NULL)"),
    }
    result_df = with_running_aggregates(
        create_series_df(spark, series), ["key"], "at", stretch, **aggregations
    )
    expected = []
    for key in "abc":
        key_rows = [row for row in series if row[0] == key]
        running_totals = accumulate(value for *_, value in key_rows)
        running_maxima = accumulate(
            (ts if value == 3 else 0 for _, ts, value in key_rows), max
        )
        expected += [
            (*row, total, max_ts or None)
            for row, total, max_ts in zip(
                key_rows, running_totals, running_maxima, strict=True
            )
        ]
    assert rows(result_df) == expected


def test_aggregate_as_of_includes_events_at_probe_time(spark, series):
    probes = sorted(
        [(key, ts) for key, ts, _ in series[::9]]
        + [("a", 0), ("a", 5000), ("a", 5000), ("z", 9)]
    )
    probes_df = spark.createDataFrame(probes, "key string, at bigint")
    result_df = aggregate_as_of(
        probes_df,
        create_series_df(spark, series * 2),
        ["key"],
        "at div 50",
        events=("sum", "1"),
    )
    counts = [
        2
        * sum(key == event_key and event_ts <= ts for event_key, event_ts, _ in series)
        for key, ts in probes
    ]
    assert rows(result_df) == [
        (*probe, count or None) for probe, count in zip(probes, counts, strict=True)
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_temporal_table_returns_version_valid_at_each_position(spark, series, sliced):
    changes_df = create_series_df(spark, series * 2).selectExpr(
        "key", "at AS seq", "value = 0 AS deleted", "value"
    )
    versions_df = materialize(
        build_versions(changes_df, ["key"], ["value"], "seq div 100")
    )
    hot_keys_df = find_hot_keys(versions_df, ["key"])
    assert "a" in {row.key for row in hot_keys_df.collect()}
    temporal_table = TemporalTable(
        versions_df, "key", "value", hot_keys_df if sliced else None
    )

    def get_value_as_of(key, position):
        return next(
            (
                value or None
                for row_key, seq, value in reversed(series)
                if row_key == key and seq <= position
            ),
            None,
        )

    probes = [(key, position) for key in "abz" for position in range(2100)]
    expected = [(*probe, get_value_as_of(*probe)) for probe in probes]
    assert (
        rows(
            temporal_table.at(
                spark.createDataFrame(probes, "ref string, at bigint"),
                "ref",
                "at",
                "found",
            )
        )
        == expected
    )

    intervals = [
        (key, start, end)
        for key in "abz"
        for start, end in ((0, 700), (700, 701), (701, None))
    ]
    subintervals_df = temporal_table.during(
        spark.createDataFrame(intervals, "ref string, seq bigint, valid_to bigint"),
        "ref",
        "found",
    )
    assert [
        (key, seq, value)
        for key, start, end, value in rows(subintervals_df)
        for seq in range(start, end or 2100)
    ] == expected


def test_range_index_returns_matching_range_with_greatest_start(spark, chance):
    ranges = [
        (start, start + chance.choice([-1, 0, 7, 9000]))
        for start in chance.sample(range(-50, 60000), 60)
    ]
    probes = sorted(
        {
            max(bound + offset, 0)
            for bounds in ranges
            for bound in bounds
            for offset in (-1, 0, 1)
        }
    )
    index = RangeIndex.of(
        spark.createDataFrame(ranges, "low bigint, high bigint"), "low", "high", "low"
    )
    result_df = index.attach(
        spark.createDataFrame([(probe,) for probe in probes], "n bigint"), "n", "found"
    )
    assert rows(result_df) == [
        (n, max((low for low, high in ranges if low <= n <= high), default=None))
        for n in probes
    ]


def test_range_index_prunes_overlapping_ranges(spark):
    ranges_df = spark.range(300).selectExpr(
        "id * 4096 AS low", "2000 * 4096 - 1 AS high"
    )
    index = RangeIndex.of(ranges_df, "low", "high", "low")
    assert rows(aggregate_by(index.blocks, longest="max(size(_ranges))")) == [(1,)]
    assert rows(index.attach(spark.sql("SELECT 5000L AS n"), "n", "found")) == [
        (5000, 4096)
    ]


def test_ancestors_traverses_long_chains_and_terminates_on_cycles(spark):
    parents = {node: node - 1 for node in range(1, 20)} | {
        30: 31,
        31: 32,
        32: 31,
        40: 40,
        50: None,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance, parents[ancestor] not in parents)
            for distance, ancestor in enumerate(path)
        ]
    nodes_df = spark.createDataFrame(
        [("t", *edge) for edge in parents.items()],
        "tree string, node bigint, parent bigint",
    )
    assert rows(
        ancestors(nodes_df).select("node", "ancestor", "distance", "is_root")
    ) == sorted(expected)


def test_linked_groups_finds_connected_components_in_chains_and_stars(spark, chance):
    chain = chance.sample(range(100, 160), 60)
    node_attributes = [
        (node, f"link{index}")
        for index in range(59)
        for node in chain[index : index + 2]
    ]
    node_attributes += [(node, "crowd") for node in range(200, 500)] + [(999, "alone")]
    expected = [(node, 100) for node in range(101, 160)] + [
        (node, 200) for node in range(201, 500)
    ]
    assert (
        rows(
            linked_groups(
                spark.createDataFrame(node_attributes, "node bigint, mark string")
            )
        )
        == expected
    )


@pytest.mark.parametrize("hub_degree", [1, 1000])
def test_pagerank_matches_exact_solution(spark, chance, hub_degree):
    num_nodes = 60
    weights = Counter(
        (chance.randrange(50), chance.choice([0, chance.randrange(57)]))
        for _ in range(150)
    )
    weights.update([(55, 56), (56, 55)])
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()], ["source", "target", "weight"]
    )
    actual = rows(
        compute_pagerank(
            spark.range(num_nodes).toDF("node"), edges_df, 0.85, 0.001, hub_degree
        )
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=0.001)


def test_pagerank_converges_on_long_chain_and_edgeless_graph(spark):
    nodes_df = spark.range(200).toDF("node")
    chain_df = spark.range(199).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    raw_scores = np.cumsum(0.85 ** np.arange(200))
    for edges_df, expected in (
        (chain_df, raw_scores / raw_scores.sum()),
        (chain_df.filter("false"), np.full(200, 1 / 200)),
    ):
        assert [
            score
            for _, score in rows(compute_pagerank(nodes_df, edges_df, 0.85, 0.001))
        ] == pytest.approx(expected, rel=0.001)


@pytest.fixture
def basket_sets(chance):
    small_baskets = [
        {0, *chance.sample(range(14), chance.randint(0, 4))} for _ in range(40)
    ]
    return [
        *small_baskets,
        set(range(10, 50)),
        set(range(20, 60)),
        {*range(10, 12), 21, 22, 23, 24, *range(55, 80)},
    ]


def create_baskets(spark, basket_sets, min_count, small):
    basket_items = [
        (item, basket_id)
        for basket_id, items in enumerate(basket_sets)
        for item in items
    ]
    return Baskets.of(
        spark.createDataFrame(basket_items * 2, "item bigint, basket bigint"),
        min_count,
        small,
    )


@pytest.mark.parametrize("small", [3, 1000])
def test_top_cooccurring_items_match_brute_force(spark, basket_sets, small):
    cooccurrences = defaultdict(Counter)
    for items in basket_sets:
        for item in items:
            cooccurrences[item].update(items - {item})
    expected = [
        (item, other, count, rank)
        for item, counts in cooccurrences.items()
        for rank, (other, count) in enumerate(
            sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:4], 1
        )
        if count >= 2
    ]
    result_df = create_baskets(spark, basket_sets, 2, small).top_partners(4)
    assert rows(result_df.select("item", "other", "together", "rank")) == sorted(
        expected
    )


def test_frequent_itemsets_match_brute_force(spark, basket_sets):
    intersections = {frozenset(a & b & c) for a, b, c in combinations(basket_sets, 3)}
    itemsets = {
        items
        for common in intersections
        for size in range(2, len(common) + 1)
        for items in combinations(sorted(common), size)
    }
    result_df = create_baskets(spark, basket_sets, 3, small=3).frequent_sets()
    expected = [
        (items, sum(basket.issuperset(items) for basket in basket_sets))
        for items in sorted(itemsets)
    ]
    assert (
        sorted((tuple(row["items"]), row.together) for row in result_df.collect())
        == expected
    )


def test_two_huge_baskets_do_not_cause_pair_explosion(spark):
    basket_items_df = spark.range(100_000).selectExpr(
        "id div 2 AS item", "id % 2 AS basket"
    )
    top_pairs_df = Baskets.of(basket_items_df, 2).top_partners(2)
    assert rows(aggregate_by(top_pairs_df, "other", items="count(*)")) == [
        (0, 49_999),
        (1, 49_999),
        (2, 2),
    ]


def test_pair_counts_are_exact_for_overlapping_large_baskets(spark, chance):
    baskets = [set(chance.sample(range(700), 300)) for _ in range(20)]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    result_df = create_baskets(spark, baskets, 9, small=64).frequent_pairs()
    assert rows(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 9
    )


def test_block_pairs_distributes_large_basket_across_tasks(spark):
    basket_df = spark.range(3000).selectExpr(
        "id AS item", "1 AS basket", "3000 AS size", "false AS spared"
    )
    pairs_per_task = [
        count
        for _, count in rows(
            aggregate_by(
                block_pairs(basket_df), "spark_partition_id()", pairs="count(*)"
            )
        )
    ]
    assert sum(pairs_per_task) == 3000 * 2999 // 2
    assert max(pairs_per_task) < 0.4 * sum(pairs_per_task)


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_similar_sets_match_brute_force_jaccard(spark, chance, threshold):
    sets = {
        set_id: {99, *chance.sample(range(18), chance.randint(2, 15))}
        for set_id in range(60)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 5], 2
        )
    ]
    members_df = spark.createDataFrame(
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "owner bigint, element bigint",
    )
    assert rows(similar_sets(members_df, threshold, 5)) == [
        pair for pair in expected if pair[3] >= threshold
    ]
