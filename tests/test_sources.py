"""Tests for paginated stores, JSON Lines directories and row-limited scans."""

from dataclasses import dataclass

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from docketry.frames import from_records
from docketry.plans.audit import build_audit
from docketry.schemas import AUDIT_ITEMS, DOCUMENT_ITEMS
from docketry.sources.exports import capped_scan, read_json_lines
from docketry.sources.paging import (
    ThrottlingStore,
    FileStore,
    Page,
    ScanRequest,
    ThrottledError,
    read_shard,
)
from docketry.sources.segmented import scan_segmented, scan_store, write_shards
from docketry.sources.tables import read_table
from tests import samples
from tests.support import settings, collect_tuples, write_data_dir


@dataclass
class FlakyPaginatedStore:
    """Fake store that throttles the first `refusals` requests for its second page."""

    refusals: int

    def fetch(self, shard, cursor, request):
        if cursor is None:
            return Page([(1, "first")], "next")
        self.refusals -= 1
        if self.refusals >= 0:
            raise ThrottledError(shard)
        return Page([(2, "second")], None)


def test_throttled_page_is_retried_up_to_max_retries():
    request = ScanRequest(max_retries=3, first_wait_seconds=0)
    assert list(read_shard(FlakyPaginatedStore(refusals=3), "s", request)) == [
        [(1, "first")],
        [(2, "second")],
    ]
    with pytest.raises(ThrottledError):
        list(read_shard(FlakyPaginatedStore(refusals=4), "s", request))


@pytest.mark.parametrize("page_size", [1, 7, 1_000])
def test_scan_reads_each_line_once_for_any_page_size(
    spark, like_a_cluster, awkward_dir, tmp_path, page_size
):
    lines_df = read_table(spark, awkward_dir, AUDIT_ITEMS)
    shards_df = write_shards(lines_df, str(tmp_path / "item store"))
    scanned_df = scan_store(
        ThrottlingStore(FileStore()), shards_df, ScanRequest(page_size=page_size)
    )
    assert shards_df.filter("scan_segment = 0").count() > 1
    assert collect_tuples(scanned_df) == collect_tuples(lines_df, *scanned_df.columns)


def test_scan_applies_filter_and_projection(spark, awkward_dir, tmp_path):
    shards_df = write_shards(
        read_table(spark, awkward_dir, AUDIT_ITEMS), str(tmp_path / "store")
    )
    scanned_df = scan_store(
        FileStore(), shards_df, ScanRequest({"actorId": "robot"}, ["actorId", "absent"])
    )
    assert set(collect_tuples(scanned_df, "attributes.*")) == {("robot", None)}


def test_scan_and_load_parse_numbers_identically_without_precision_loss(
    spark, tmp_path
):
    large_integer = "123456789012345678901234567890123456789012"
    precise_decimal = "-1.23456789012345678e5"
    expected_by_literal = {
        "12345678901234567.25": "12345678901234567.25",
        "12.50": "12.5",
        "1e3": "1000.0",
    }
    expected_by_literal |= {
        large_integer: large_integer,
        precise_decimal: precise_decimal,
        f'"a \\", {large_integer}]"': f'a ", {large_integer}]',
    }
    item_template = '{"actionType": "DemandArchived", "createdTs": 1700000000.49999999, "documentId": #, "payload": %s}'
    items = [
        (item_template % '{"archiveReason": #}').replace("#", literal)
        for literal in expected_by_literal
    ]
    data_dir = write_data_dir(
        tmp_path, {AUDIT_ITEMS: samples.make_export_lines(*items)}
    )

    loaded_df = build_audit(spark, data_dir)
    expected = {(text, 1_700_000_000): 1 for text in expected_by_literal.values()}
    assert (
        collect_tuples(scan_segmented(spark, data_dir), "document_id", "created_ts")
        == expected
    )
    assert collect_tuples(loaded_df, "document_id", "created_ts") == expected
    assert collect_tuples(loaded_df, "last_archive_reason", "created_ts") == expected


def test_scan_fails_on_non_throttling_read_error(spark, tmp_path):
    missing_shard = {"scan_segment": 0, "shard": str(tmp_path / "gone")}
    shards_df = from_records(spark, [missing_shard], "scan_segment int, shard string")
    with pytest.raises(PythonException, match="gone"):
        scan_store(FileStore(), shards_df, ScanRequest()).collect()


def test_corrupt_export_fails_even_with_ignore_corrupt_files(spark, tmp_path):
    # Corrupted on purpose for this test.
    (tmp_path / "part.json.gz").write_bytes(b"not gzip")
    with settings(spark, {"files.ignoreCorruptFiles": True}), pytest.raises(
        Py4JJavaError, match="part.json.gz"
    ):
        read_json_lines(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_capped_scan_returns_distinct_lines_up_to_limit(spark, data_root, scale):
    all_rows = collect_tuples(read_table(spark, str(data_root / scale), DOCUMENT_ITEMS))
    capped_rows = collect_tuples(capped_scan(spark, str(data_root / scale)))
    assert capped_rows <= all_rows
    assert len(capped_rows) == min(500, len(all_rows))
