"""Tests for physical execution: file scans, shuffles and distribution of hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from docketry.operators.joins import join_lookup, with_group_aggregates
from docketry.operators.ordered import RunningSum, scan_in_order
from docketry.operators.quality import conform_to_schema
from docketry.plans.cases import parse_case_rows
from docketry.plans.marts import with_last_action
from docketry.queries import QUERIES
from docketry.reports.history import diff_case_versions
from docketry.schemas import CASES, DOCUMENT_ITEMS
from docketry.sources.tables import filter_by_environment, read_table
from tests.support import get_executed_plan, settings

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("plans", "reports")
]


@pytest.fixture
def data_dir(spark, data_root):
    with settings(
        spark, {"maxMetadataStringLength": 10_000, "debug.maxToStringFields": 1_000}
    ):
        yield str(data_root / "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, like_a_cluster, data_dir, steps, name
):
    final_plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert not re.findall(
        ".*(?:Python|InPandas|Cartesian|NestedLoop|SinglePartition).*",
        "\n".join([*steps, final_plan]),
    )


def test_large_export_is_parsed_once_without_shuffle(spark):
    plan = get_executed_plan(
        parse_case_rows(spark.range(1_000).selectExpr("string(id) AS item"))
    )
    assert len(re.findall(r"parseJson\(concat\(\[, [^#]*item#", plan)) == 1
    assert "Exchange" not in plan


def test_environment_filter_is_pushed_down(spark, data_dir):
    cases_df = filter_by_environment(
        parse_case_rows(read_table(spark, data_dir, DOCUMENT_ITEMS)), "prod"
    )
    assert "EqualTo(source_env,prod)" in get_executed_plan(cases_df)


def test_summary_scans_each_table_once_and_prunes_free_text_columns(spark, data_dir):
    plan = get_executed_plan(QUERIES["demands_summary"](spark, data_dir))
    assert plan.count("FileScan") == 4
    assert not re.search(
        "last_archive_comment|assigned_case_collaborator|default_demand_config", plan
    )


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Yield a DataFrame where half the rows share one key, with AQE skew thresholds scaled down to its size."""
    skew_conf = {
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(
        spark,
        {
            **skew_conf,
            "shuffle.partitions": 32,
            "adaptive.forceOptimizeSkewedJoin": False,
        },
    ):
        yield spark.range(0, 64_000, 1, 16).selectExpr(
            "id", "if(id % 2 = 0, 'hot', string(id)) AS document_id"
        )


def get_largest_task_share(df) -> float:
    tasks_pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return tasks_pdf.task.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key(skewed):
    assert (
        get_largest_task_share(
            join_lookup(skewed, skewed.groupBy("document_id").count(), ["document_id"])
        )
        < 0.1
    )


def test_group_aggregates_stay_balanced_with_skew_join_disabled(spark, skewed):
    with settings(
        spark, {"adaptive.skewJoin.enabled": False, "files.minPartitionNum": 16}
    ):
        assert (
            get_largest_task_share(
                with_group_aggregates(skewed, ["document_id"], total=F.sum("id"))
            )
            < 0.1
        )


def test_ordered_scan_splits_hot_key(skewed):
    assert (
        get_largest_task_share(
            scan_in_order(skewed, ["document_id"], ["id"], total=RunningSum("id"))
        )
        < 0.15
    )


def test_change_log_splits_document_with_many_versions(skewed):
    cases_df = conform_to_schema(
        skewed.selectExpr("document_id", "id AS version", "id AS sending_firm"), CASES
    )
    assert get_largest_task_share(diff_case_versions(cases_df)) < 0.15


def test_change_log_shuffles_unskewed_documents_once_without_materializing(
    spark, like_a_cluster, data_dir
):
    changes_df = QUERIES["case_version_changes"](spark, data_dir)
    assert changes_df.collect()
    final_plan = get_executed_plan(changes_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"\bExchange ", final_plan)) == final_plan.count("FileScan") == 1
    )
    assert "raw_cases.parquet" in final_plan


def test_last_action_splits_hot_key_with_tied_timestamps(skewed):
    note_exprs = [
        "'' AS last_archive_reason",
        "md5(string(id)) AS last_archive_comment",
    ]
    audit_df = skewed.selectExpr("*", "1 AS created_ts", *note_exprs)
    assert (
        get_largest_task_share(
            with_last_action(skewed.select("document_id").distinct(), audit_df)
        )
        < 0.1
    )
