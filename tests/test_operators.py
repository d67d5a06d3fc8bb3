"""Tests that compare the generic operators with brute-force results on skewed and edge-case data."""

from collections import defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from docketry.frames import collect_bounded, from_records
from docketry.operators import joins
from docketry.operators.components import with_component
from docketry.operators.fuzzy import LONG_KEY_LENGTH, find_nearest_keys
from docketry.operators.ordered import (
    PreviousValue,
    RunningSum,
    GroupTotal,
    build_histogram,
    quantile,
    scan_in_order,
)
from docketry.operators.quality import conform_to_schema, inspect
from docketry.schemas import Table
from tests.support import make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_rows(rng: Random) -> list[dict]:
    keys = ["hot"] * 12 + [None, None, None, "", "a", "z"]
    return [
        {
            "key": rng.choice(keys),
            "at": position,
            "amount": rng.randrange(-3, 9),
            "mark": position if position % 97 == 0 else None,
        }
        for position in rng.sample(range(-300, 300), 600)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_ordered_scan_propagates_state_across_blocks(spark, descending):
    rows = generate_skewed_rows(Random(1))
    expected = []
    for key in {row["key"] for row in rows}:
        group = sorted(
            (row for row in rows if row["key"] == key),
            key=lambda row: row["at"],
            reverse=descending,
        )
        running_sum = 0
        previous = None
        total = sum(row["amount"] for row in group)
        for row in group:
            running_sum += row["amount"]
            expected.append((row["at"], running_sum, total, previous))
            previous = previous if row["mark"] is None else row["mark"]

    input_df = from_records(spark, rows, "key string, at int, amount int, mark int")
    measures = {
        "running": RunningSum("amount"),
        "total": GroupTotal("amount"),
        "previous": PreviousValue("mark"),
    }
    result_df = scan_in_order(
        input_df, ["key"], ["at"], descending=descending, **measures
    )
    assert collect_tuples(result_df, "at", *measures) == dict.fromkeys(expected, 1)


def test_group_aggregates_are_correct_for_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(joins, "LARGEST_GROUPS", 6)
    rows = generate_skewed_rows(Random(5)) + [
        {"key": f"tied {n}", "at": 1_000 + n, "amount": n} for n in range(20)
    ]
    expected = [
        (
            row["at"],
            sum(other["amount"] for other in rows if other["key"] == row["key"]),
        )
        for row in rows
    ]
    input_df = from_records(spark, rows, "key string, at int, amount int")
    assert collect_tuples(
        joins.with_group_aggregates(input_df, ["key"], total=F.sum("amount")),
        "at",
        "total",
    ) == dict.fromkeys(expected, 1)


def test_quantiles_are_exact(spark):
    rows = generate_skewed_rows(Random(2)) + [{"key": "unknown"}, {"key": "hot"}]
    values_by_key = defaultdict(list)
    for row in rows[:-2]:
        values_by_key[row["key"]].append(row["at"] // 7)
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    expected = [
        (key, *(sorted(values)[ceil(p * len(values)) - 1] for p in probabilities))
        for key, values in values_by_key.items()
    ]

    histogram_df = build_histogram(
        from_records(spark, rows, "key string, at int"), ["key"], floor(col("at") / 7)
    )
    result_df = histogram_df.groupBy("key").agg(
        *(quantile(p).alias(f"q{n}") for n, p in enumerate(probabilities))
    )
    assert collect_tuples(result_df) == dict.fromkeys(
        [*expected, ("unknown", None, None, None, None)], 1
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    edges = [(n, n + 1) for n in range(150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2200)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    edges += [(5, 4), (4000, 4000), (4001, None), (None, 4002)]
    roots = {node: node for edge in edges for node in edge if node is not None}
    while pending_edges := [
        (a, b) for a, b in edges if None not in (a, b) and roots[a] != roots[b]
    ]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    nodes_df = from_records(spark, [{"node": node} for node in roots], "node int")
    edges_df = from_records(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    assert collect_tuples(
        with_component(nodes_df, "node", edges_df, "root")
    ) == dict.fromkeys(roots.items(), 1)


def test_fuzzy_match_finds_all_keys_within_edit_distance_two(spark):
    rng = Random(4)

    def apply_random_edits(key: str, edits: int) -> str:
        for _ in range(edits):
            position = rng.choice(
                [0, len(key), rng.randrange(len(key) + 1), rng.randrange(len(key) + 1)]
            )
            key = (
                key[:position]
                + rng.choice(["", "a", "x"])
                + key[position + rng.randrange(2) :]
            )
        return key or "q"

    lengths = [
        1,
        2,
        3,
        4,
        5,
        12,
        30,
        *range(LONG_KEY_LENGTH - 3, LONG_KEY_LENGTH + 4),
        700,
    ]
    originals = ["".join(rng.choices("abc", k=length)) for length in lengths * 2]
    candidates = {
        apply_random_edits(key, edits) for key in originals for edits in (0, 1, 2)
    }
    probes = {
        apply_random_edits(key, edits)
        for key in originals
        for edits in (0, 1, 2, 2, 2, 3, 3, 5)
    }
    expected = []
    for probe in probes:
        distance_sql = "SELECT levenshtein(?, k), k FROM unnest(?) t(k)"
        distances = duckdb.execute(distance_sql, [probe, list(candidates)]).fetchall()
        min_distance, nearest = min(distances)
        if min_distance <= 2:
            expected.append(
                (
                    probe,
                    min_distance,
                    nearest,
                    sum(distance == min_distance for distance, _ in distances),
                )
            )

    input_dfs = [
        from_records(spark, [{"key": key} for key in keys], "key string")
        for keys in (probes, candidates)
    ]
    assert len(expected) < len(probes)
    assert collect_tuples(find_nearest_keys(*input_dfs)) == dict.fromkeys(expected, 1)


PAIRS = Table("pairs", {"a": "string", "b": "bigint"}, required=("a",), key=("a", "b"))


def test_conform_to_schema_reorders_casts_fills_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        from_records(spark, [{"extra": "x", "b": 1}], "extra string, b int"), PAIRS
    )
    assert conformed_df.dtypes == list(PAIRS.types.items())
    assert conformed_df.collect() == [(None, 1)]


def test_keys_containing_null_are_not_counted_as_duplicates(spark):
    rows = (
        [{"a": "x", "b": 1}] * 3
        + [{"a": "x"}] * 2
        + [{"b": 1}] * 2
        + [{"a": "", "b": 1}]
    )
    assert inspect(make_df(spark, PAIRS, rows), PAIRS).problems(expected_rows=9) == [
        "pairs: 8 rows stored, 9 expected",
        "pairs: 2 rows lack a required value",
        "pairs: 1 keys are repeated",
    ]


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")
