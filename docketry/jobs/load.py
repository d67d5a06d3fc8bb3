"""Shared staging and validation for load jobs, plus a basic full-overwrite load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from docketry.frames import run_concurrently
from docketry.operators.quality import DataQualityError
from docketry.schemas import Table
from docketry.sinks.warehouse import Release, Warehouse


@dataclass(frozen=True)
class StagedLoad:
    """The result of staging tables: their counters and any validation failures that block publishing."""

    release: Release
    counters: Sequence[Mapping[str, Any]] = ()
    problems: Sequence[str] = ()

    def __add__(self, other: StagedLoad) -> StagedLoad:
        return StagedLoad(
            self.release,
            [*self.counters, *other.counters],
            [*self.problems, *other.problems],
        )

    def finish(self, job: str, run_id: str = "") -> StagedLoad:
        """Publish all staged tables if validation passed; otherwise publish nothing."""
        if not self.problems:
            self.release.publish(job, run_id)
        return self

    def or_raise(self) -> StagedLoad:
        """Raise ``DataQualityError`` if validation failed."""
        if self.problems:
            raise DataQualityError("; ".join(self.problems))
        return self


def stage_table(release: Release, table: Table, df: DataFrame) -> StagedLoad:
    """Stage a table overwrite, then read it back to validate its row count and constraints."""
    row_count = release.replace(table, df)
    inspection = release.inspect(table)
    counters = {
        "table_name": table.name,
        "built_rows": row_count,
        "null_violations": inspection.null_violations,
        "repeated_keys": inspection.repeated_keys,
    }
    return StagedLoad(release, [counters], inspection.problems(row_count))


def stage_tables(release: Release, table_dfs: Mapping[Table, DataFrame]) -> StagedLoad:
    """Run ``stage_table`` concurrently for multiple tables."""
    loads = run_concurrently(
        release.warehouse.spark,
        lambda table: stage_table(release, table, table_dfs[table]),
        table_dfs,
    )
    return sum(loads, StagedLoad(release))


def check_emptied_tables(release: Release, tables: Iterable[Table]) -> list[str]:
    """Return an error for each non-empty table the release would empty, as zero rows indicate a failed export."""
    return [
        f"{table.name}: an empty load would replace a filled table"
        for table in tables
        if release.base.folders(table)
        and release.read(table).isEmpty()
        and not release.base.read(table).isEmpty()
    ]


def load_tables(
    table_dfs: Mapping[Table, DataFrame], warehouse: Warehouse
) -> StagedLoad:
    """Overwrite the tables atomically, leaving all unchanged if any fails validation or would be emptied."""
    release = warehouse.release()
    load = stage_tables(release, table_dfs)
    return (
        load + StagedLoad(release, problems=check_emptied_tables(release, table_dfs))
    ).finish("load_tables")
