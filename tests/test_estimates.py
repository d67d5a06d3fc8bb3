"""Tests that compare sketches and samples with exact brute-force results."""

from collections import Counter, defaultdict
from math import ceil, floor
from statistics import mean

import pytest
from pyspark.sql.functions import struct, to_json

from docketry.plans.marts import read_uploaded
from docketry.reports import sketches
from docketry.reports.billing import invoice_review_sample, sample_invoice_demands
from tests.support import run_plain_sql, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir, like_a_cluster):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture
def uploaded(data_dir):
    return run_plain_sql(data_dir, "demands_uploaded").to_pylist()


def test_approx_distinct_clients_within_tolerance(spark, data_dir, uploaded):
    clients = defaultdict(list)
    for demand in uploaded:
        if demand["matter_client_id"] is not None:
            for period in ("%Y-%m", "%Y", "all"):
                key = (
                    demand["recipient_carrier"] or "",
                    demand["demand_uploaded_date"].strftime(period),
                )
                clients[key].append(demand["matter_client_id"])

    for carrier, period, demand_count, estimate in sketches.approx_distinct_clients(
        spark, data_dir
    ).collect():
        ids = clients.pop((carrier, period))
        assert demand_count == len(ids)
        assert estimate == pytest.approx(len(set(ids)), rel=0.03)
    assert not clients


def test_approx_archive_quantiles_within_rank_error(spark, data_dir, uploaded):
    durations = defaultdict(list)
    for demand in uploaded:
        start = demand["demand_uploaded_date"]
        end = demand["demand_archived_date"]
        if end and end >= start:
            durations[demand["claim_coverage"] or "", end.year].append(
                (end - start).total_seconds()
            )

    for coverage, year, n, *estimates in sketches.approx_archive_quantiles(
        spark, data_dir
    ).collect():
        exact = sorted(durations.pop((coverage, year)))
        assert n == len(exact)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, floor((probability - 0.005) * n))
            max_rank = min(n, ceil((probability + 0.005) * n))
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]
    assert not durations


def assert_heavy_hitters(heavy_hitters: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total
    } <= {row.id_value for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.total_lines == total
        assert exact_counts[row.id_value] >= 0.001 * total
        assert abs(row.approx_lines - exact_counts[row.id_value]) <= 0.001 * total


def test_heavy_hitters_include_frequent_and_exclude_rare_values(spark, data_dir):
    actions = run_plain_sql(data_dir, "audit_actions")
    heavy_hitters = sketches.audit_heavy_hitters(spark, data_dir).collect()
    for attribute, column in {
        "documentId": "document_id",
        "actorId": "actor_id",
    }.items():
        exact_counts = Counter(actions[column].drop_null().to_pylist())
        assert_heavy_hitters(
            [row for row in heavy_hitters if row.attribute == attribute], exact_counts
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_counts = {"": 100_000, "just frequent": 600, "just rare": 299}
    case_expr = "CASE WHEN id < 100000 THEN '' WHEN id < 100600 THEN 'just frequent' WHEN id < 100899 THEN 'just rare'"
    items_df = (
        spark.range(300_000)
        .selectExpr(f"{case_expr} ELSE string(id) END AS documentId")
        .repartition(7)
    )
    heavy_hitters = sketches.find_heavy_hitters(
        items_df.select(to_json(struct("documentId")).alias("item"))
    ).collect()
    assert_heavy_hitters(
        heavy_hitters,
        Counter(value_counts) + Counter(map(str, range(100_899, 300_000))),
    )


def test_stratified_sample_has_expected_sizes_and_is_unbiased(
    spark, data_dir, uploaded
):
    strata = defaultdict(list)
    for demand in sorted(
        uploaded, key=lambda row: (row["demand_uploaded_date"], row["document_id"])
    ):
        strata[
            f"{demand['demand_uploaded_date']:%Y-%m}", demand["sending_firm"] or ""
        ].append(demand["document_id"])

    sample = invoice_review_sample(spark, data_dir).collect()
    expected_sizes = {
        (*key, len(ids), ceil(len(ids) / 50)): ceil(len(ids) / 50)
        for key, ids in strata.items()
    }
    assert Counter(row[1:] for row in set(sample)) == expected_sizes
    ranks = [
        (strata[row.month, row.sending_firm].index(row.document_id) + 0.5)
        / row.group_size
        for row in sample
    ]
    assert mean(ranks) == pytest.approx(0.5, abs=1 / len(ranks) ** 0.5)


def test_sample_depends_on_seed_not_row_order(spark, data_root):
    demands_df = read_uploaded(spark, str(data_root / "sf0.01"), "sending_firm")
    baseline = collect_tuples(sample_invoice_demands(demands_df, seed=1))
    assert baseline == collect_tuples(
        sample_invoice_demands(demands_df.repartition(5), seed=1)
    )
    assert baseline != collect_tuples(sample_invoice_demands(demands_df, seed=2))
