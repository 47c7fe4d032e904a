"""Skew-handling operators, checked against brute-force results on both code paths."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ridgeline.operators.clipping import sigma_clip
from ridgeline.operators.components import connected_components, member_components
from ridgeline.operators.describe import sample_stddev
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.neighbours import nearest_neighbours
from ridgeline.operators.ordered import OrderedGroups, as_of_join, last_per_key
from ridgeline.runtime.session import MAX_GROUP_ROWS
from tests.compare import to_sorted_tuples


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def generate_skewed_keys(rng, count):
    """Generate keys where one hot key covers about half the rows and a sizeable share are null."""
    return [
        rng.choice(["hot"] * 5 + [None, *(f"k{rng.randrange(30)}",) * 4])
        for _ in range(count)
    ]


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(either, how):
    keys = generate_skewed_keys(random.Random(1), 300)
    labels = {"hot": "H", None: "N", "k3": "K", "unused": "U"}
    facts_df = make_df(either, n=range(len(keys)), key=keys)
    lookup_df = make_df(either, key=list(labels), label=list(labels.values()))
    expected = [
        (n, k, labels.get(k))
        for n, k in enumerate(keys)
        if how == "left" or k in labels
    ]
    assert to_sorted_tuples(lookup_join(facts_df, lookup_df, ["key"], how)) == expected


def test_lookup_join_spreads_hot_key_across_partitions(strained):
    facts_df = strained.range(4000).withColumn("key", lit("hot"))
    joined_df = lookup_join(
        facts_df, make_df(strained, key=["hot"], label=["H"]), ["key"]
    )
    assert max_partition_fraction(joined_df) < 0.5


def test_ordered_groups(either):
    rng = random.Random(2)
    keys = generate_skewed_keys(rng, 400)
    values = [rng.randrange(9) if rng.random() < 0.1 else None for _ in keys]
    column_mappings = ({name: "v"} for name in ("so_far", "total", "before", "after"))
    result_df = OrderedGroups(["key"], ["n"], *column_mappings).apply(
        make_df(either, n=range(400), key=keys, v=values)
    )

    def sum_or_none(numbers):
        return sum(numbers) if numbers else None

    expected = []
    for n, (key, value) in enumerate(zip(keys, values)):
        group = [(m, v) for m, v in enumerate(values) if keys[m] == key]
        preceding = [v for m, v in group if m < n and v is not None]
        cumulative = [v for m, v in group if m <= n and v is not None]
        non_null = [v for _, v in group if v is not None]
        next_value = next((v for m, v in group if m > n), None)
        expected.append(
            (
                n,
                key,
                value,
                sum_or_none(cumulative),
                sum_or_none(non_null),
                sum_or_none(preceding[-1:]),
                next_value,
            )
        )
    assert (
        to_sorted_tuples(
            result_df.select("n", "key", "v", "so_far", "total", "before", "after")
        )
        == expected
    )


def test_ordered_groups_spreads_hot_key_across_partitions(strained):
    df = strained.range(4000).withColumn("key", lit("hot"))
    running_sum_df = OrderedGroups(["key"], ["id"], running_sum={"sum": "id"}).apply(df)
    assert max_partition_fraction(running_sum_df.where(col("sum") >= 0)) < 0.2


def test_as_of_join(either):
    rng = random.Random(3)
    events = [
        (n, k, rng.choice([None, *range(20)]))
        for n, k in enumerate(generate_skewed_keys(rng, 200))
    ]
    states = [
        (k, rng.randrange(20), n)
        for n, k in enumerate(generate_skewed_keys(rng, 60))
        if k
    ]

    def get_state_as_of(key, time):
        candidates = [
            (t, s) for k, t, s in states if k == key and time is not None and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(either, **dict(zip(("n", "key", "time"), zip(*events)))),
        make_df(either, **dict(zip(("key", "time", "state"), zip(*states)))),
        "key",
        "time",
        "state",
    )
    assert to_sorted_tuples(joined_df) == [
        (n, key, time, get_state_as_of(key, time)) for n, key, time in events
    ]


def test_last_per_key_orders_nulls_first(spark):
    df = make_df(
        spark, key=["a", "a", "b", "b"], time=[None, 1, None, None], n=[9, 1, 2, 3]
    )
    assert to_sorted_tuples(last_per_key(df, ["key"], ["time", "n"])) == [
        ("a", 1, 1),
        ("b", None, 3),
    ]


def test_weighted_summary_stats_match_repeated_rows(either):
    rng = random.Random(4)
    rows = [
        (k, rng.choice([None, 1e9 + rng.randrange(90)]), rng.randint(1, 5))
        for k in generate_skewed_keys(rng, 500)
    ]
    rows += [
        ("none", None, 2),
        ("single", 0.1, 1),
        ("equal", 0.1, 3),
        ("equal", 0.1, 4),
    ]
    repeated_values = defaultdict(list)
    for key, value, weight in rows:
        repeated_values[key] += [] if value is None else [value] * weight

    df = make_df(either, **dict(zip(("key", "x", "weight"), zip(*rows))))
    stats_by_key = {
        key: rest
        for key, *rest in to_sorted_tuples(
            sample_stddev(df, ["key"], {"x": "x"}, "weight")
        )
    }
    assert set(stats_by_key) == set(repeated_values) - {None}
    assert stats_by_key.pop("none") == [0] + [None] * 7
    assert (stats_by_key["equal"][2], stats_by_key["single"][2]) == (0, None)
    for key, stats in stats_by_key.items():
        if values := repeated_values[key]:
            stddev = np.std(values, ddof=1) if len(values) > 1 else np.nan
            percentiles = np.percentile(values, [0, 25, 50, 75, 100])
            expected = [len(values), np.mean(values), stddev, *percentiles]
            np.testing.assert_allclose(
                np.array(stats, float), expected, rtol=0, atol=1e-5
            )


def test_sigma_clipping(either):
    rng = random.Random(5)
    groups = {
        "tailed": [round(rng.lognormvariate(3, 0.7)) for _ in range(400)] + [1e15],
        "one odd": [0.1] * 40 + [9.0],
        "single": [7.0],
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = make_df(
        either, key=keys, x=[float(v) for v in itertools.chain(*groups.values())]
    )
    stats_by_key = {
        key: rest for key, *rest in to_sorted_tuples(sigma_clip(df, ["key"], "x"))
    }

    inliers = np.array(groups["tailed"])
    iterations = 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    expected_stats = [inliers.mean(), inliers.std(ddof=1), inliers.min(), inliers.max()]
    assert iterations > 2
    assert stats_by_key["tailed"] == pytest.approx(
        [iterations, len(inliers), 401 - len(inliers), *expected_stats]
    )
    assert stats_by_key["one odd"] == [1, 40, 1, 0.1, 0, 0.1, 0.1]
    assert stats_by_key["single"] == [0, 1, 0, 7, None, 7, 7]


def test_sigma_clipping_keeps_boundary_values_and_never_empties_a_group(either):
    df = make_df(either, key=["a"] * 3, x=[1.0, 2.0, 3.0])
    assert to_sorted_tuples(sigma_clip(df, ["key"], "x", sigmas=1)) == [
        ("a", 0, 3, 0, 2, 1, 1, 3)
    ]
    with pytest.raises(ValueError, match="lose all its values"):
        sigma_clip(df, ["key"], "x", sigmas=0.5)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(9000, n) for n in range(5000, 6000)]
    edges = chain_edges + star_edges + [(-1, -2), (-2, -1), (-7, -7)]
    nodes_by_component = defaultdict(set)
    for node, component in to_sorted_tuples(
        connected_components(make_df(spark, **dict(zip("ab", zip(*edges)))))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        {9000, *range(5000, 6000)},
        set(range(1501)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_member_components_are_computed_per_row(spark):
    permutation = random.Random(6).sample(range(300), 300)
    chain = [[{"t": float(n)}, {"t": n + 1.0}] for n in permutation]
    disconnected = [[{"t": 0.0}], [], [{"t": 1.0}], [{"t": -0.0}]]
    df = make_df(spark, tokens=[chain, [], disconnected]).coalesce(1)
    labels = [
        list(map(tuple, row[0]))
        for row in df.select(member_components(df.tokens)).collect()
    ]
    assert labels == [[(1, 300)] * 300, [], [(1, 2), (2, 1), (3, 1), (1, 2)]]


def generate_sparse_vectors(rng, count):
    vectors = rng.lognormal(5, 1, (count, 8)) * (rng.random((count, 8)) < 0.4)
    vectors[: count // 3] = [100, 0, 0, 0, 100, 0, 0, 0]
    return vectors


@pytest.mark.parametrize("count", [3, 4000])
def test_nearest_neighbours_are_exact(either, count):
    rng = np.random.default_rng(7)
    queries = generate_sparse_vectors(rng, 150)
    points = generate_sparse_vectors(rng, count)
    queries_df, points_df = (
        make_df(either, id=range(len(v)), vector=v.tolist()) for v in (queries, points)
    )
    actual = (
        nearest_neighbours(queries_df, points_df, 5)
        .toPandas()
        .sort_values(["query", "place"])
    )

    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    np.testing.assert_allclose(actual["distance"], np.sort(distances)[:, :5].ravel())
    np.testing.assert_allclose(
        actual["distance"], distances[actual["query"], actual["point"]]
    )
    assert not actual.duplicated(["query", "point"]).any()


def test_nearest_neighbours_handles_hot_cell_replica_without_queries(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "1")
    queries_df = make_df(session, id=range(40), vector=[[0.0, 0.0]] * 40)
    points_df = make_df(session, id=[7, 8], vector=[[3.0, 4.0], [6.0, 8.0]])
    assert to_sorted_tuples(nearest_neighbours(queries_df, points_df, 1)) == [
        (n, 7, 5, 1) for n in range(40)
    ]
