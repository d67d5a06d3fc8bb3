"""Register tables in the Spark catalog for SQL access.

Each table is exposed as a view over its data folders, which can be repointed to other folders atomically.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docketry.operators.quality import DataQualityError
from docketry.schemas import LAYERS, Table


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_persistent(spark: SparkSession) -> bool:
    """Return whether catalog entries persist after this process exits. Spark's default catalog is in-memory."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_layer_databases(spark: SparkSession, prefix: str, root: str) -> None:
    """Create one database per layer for the warehouse at ``root``. Raise if a database name has another owner."""
    if not re.fullmatch("([a-z][a-z0-9_]*)?", prefix):
        raise DataQualityError(
            f"the prefix {prefix!r} must be a small letter followed by such letters, digits or '_'"
        )
    for layer in LAYERS:
        location = _quote_sql_literal(f"{root}/layers/{layer}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} COMMENT {_quote_sql_literal(root)} LOCATION {location}"
        )
        if (owner := spark.catalog.getDatabase(prefix + layer).description) != root:
            raise DataQualityError(
                f"the name {prefix}{layer} is taken by {owner or 'another database'}; choose a prefix"
            )


def register_table(
    spark: SparkSession, view_name: str, table: Table, locations: Sequence[str]
) -> None:
    """Create or update ``view_name`` over the given Parquet paths or glob patterns, cast to the table's schema."""

    def build_select(clause: str, expr_template: str) -> str:
        casts = (
            f"CAST({expr_template.format(column)} AS {dtype}) AS `{column}`"
            for column, dtype in table.types.items()
        )
        return f"SELECT {', '.join(casts)} {clause}"

    selects = [
        build_select(f"FROM parquet.`{location.replace('`', '``')}`", "`{}`")
        for location in locations
    ]
    query = " UNION ALL ".join(selects) or build_select("WHERE false", "NULL")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )
