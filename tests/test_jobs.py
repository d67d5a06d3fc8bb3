"""Tests for load jobs that are rerun, rejected, interrupted or applied incrementally."""

from itertools import count

import pytest

from docketry import schemas
from docketry.jobs.demand_ingest import ingest_demands
from docketry.jobs.incremental import apply_exports
from docketry.schemas import (
    AUDIT_ITEMS,
    DEMANDS_SUMMARY,
    DOCUMENT_ITEMS,
    METADATA_ITEMS,
    REPORT_PAGES,
    TEMPLATE_ITEMS,
)
from docketry.sources.tables import Exports
from tests.samples import EXPECTED_SUMMARY, make_export_lines, pages, make_valid_sources
from tests.support import collect_tuples, write_data_dir

ALL_TABLES = (*schemas.RAW_TABLES, *schemas.MARTS)


@pytest.fixture
def folder(tmp_path):
    dir_counter = count()
    return lambda tables: write_data_dir(tmp_path / f"data{next(dir_counter)}", tables)


def inject_failures(func, num_failures: int):
    """Wrap `func` so that its first `num_failures` calls raise ConnectionError."""
    call_counter = count()

    def flaky(*args, **kwargs):
        if next(call_counter) < num_failures:
            raise ConnectionError("made up for the test")
        return func(*args, **kwargs)

    return flaky


def test_stale_summary_is_rebuilt_before_incremental_update(spark, warehouse, folder):
    ingest_demands(
        Exports.read(spark, folder(make_valid_sources())), "prod", warehouse
    ).or_raise()
    apply_exports(Exports.read(spark, folder({})), "prod", warehouse).or_raise()
    assert collect_tuples(warehouse.read(DEMANDS_SUMMARY)) == EXPECTED_SUMMARY
