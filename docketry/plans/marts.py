"""Build the billing marts: billable demands and their monthly counts per firm.

Cases, metadata and audit rows are each aggregated to one row per document before joining, so every join is
one-to-one and reuses the partitioning from the aggregation.

The inputs may contain multiple snapshots of each table, such as one per month. ``snapshot_keys`` names the columns
that identify a snapshot; results are then computed per snapshot and include those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from docketry.functions.times import from_epoch, month_of
from docketry.operators.joins import join_lookup
from docketry.operators.latest import desc_sort_key, get_min_per_key, min_row
from docketry.schemas import (
    AUDIT,
    CASES,
    DEMAND_TABLES,
    DEMANDS_ARCHIVED,
    DEMANDS_UPLOADED,
    METADATA,
    TEMPLATES,
)
from docketry.sources.tables import read_table, read_tables
from docketry.storage import materialize

UPLOADED_TS = "demand_uploaded_ts"
ARCHIVED_TS = "demand_archived_ts"
TIED_ROWS_PER_CHUNK = 500

# Mart columns that have a different name in the raw tables.
_RAW_COLUMN_NAMES = {"matter_client_id": "client_id"}
_MART_TIMESTAMP_COLUMNS = {
    "demand_uploaded_date": UPLOADED_TS,
    "demand_archived_date": ARCHIVED_TS,
}
_ARCHIVE_NOTE_COLUMNS = ["last_archive_reason", "last_archive_comment"]


def get_current_cases(
    cases: DataFrame,
    columns: Sequence[str] = (),
    snapshot_keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the highest-version row per document. Null versions rank highest; ties go to the row that sorts first.

    Schema columns after the last requested one cannot affect tie-breaking on earlier columns, so they are
    pruned from the scan and the shuffle. If ``columns`` is empty, all columns are returned.
    """
    required_columns = CASES.columns_through(["version", *(columns or CASES.columns)])
    valid_cases = cases.filter(isnotnull("document_id")).select(
        *required_columns, *snapshot_keys
    )
    return get_min_per_key(
        valid_cases,
        ["document_id", *snapshot_keys],
        desc_sort_key("version"),
        **aggregates,
    )


def is_client_level(template_name_col: str) -> Column:
    """Check if the template name contains 'client'. Such letters go to the firm's own client and are not billed."""
    return coalesce(col(template_name_col).rlike("(?i)client"), lit(False))


def get_current_templates(
    templates: DataFrame, snapshot_keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return each template's highest version with a ``client_level`` flag, ignoring empty template IDs."""
    versions = templates.filter(col("template_id") != "").select(
        "template_id", "template_name", "version", *snapshot_keys
    )
    current_templates = get_min_per_key(
        versions,
        ["template_id", *snapshot_keys],
        desc_sort_key("version"),
        **aggregates,
    )
    return current_templates.withColumn(
        "client_level", is_client_level("template_name")
    )


def with_client_level(
    demands: DataFrame, templates: DataFrame, snapshot_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``client_level`` from the current version of the demand's template, or null if no template matches."""
    join_keys = ["demand_template_id", *snapshot_keys]
    current_templates = get_current_templates(
        templates, snapshot_keys
    ).withColumnRenamed("template_id", "demand_template_id")
    return join_lookup(
        demands, current_templates.select(*join_keys, "client_level"), join_keys
    )


def is_billable() -> Column:
    """Check if a demand is billable: it has no template, or a known template that is not client-level."""
    return (coalesce("demand_template_id", lit("")) == "") | col(
        "client_level"
    ).eqNullSafe(False)


def filter_billable(
    demands: DataFrame, templates: DataFrame, snapshot_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the demands that are billable based on their ``demand_template_id``."""
    return (
        with_client_level(demands, templates, snapshot_keys)
        .filter(is_billable())
        .drop("client_level")
    )


def state_at(timestamp_col: str) -> Column:
    """Return an aggregate selecting the metadata row that sorts first among those with a non-null ``timestamp_col``."""
    return min_row(METADATA.columns[1:], where=isnotnull(timestamp_col))


def get_last_action_stats(audit: DataFrame) -> DataFrame:
    """Return each document's latest ``created_ts``, the ``tied_rows`` count at that time and total ``audit_rows``."""
    timestamp_counts = audit.groupBy("document_id", "created_ts").agg(
        count("*").alias("rows")
    )
    document_stats = timestamp_counts.groupBy("document_id").agg(
        F.max("created_ts").alias("last_ts"),
        max_by("rows", "created_ts").alias("tied_rows"),
        F.sum("rows").alias("audit_rows"),
    )
    return document_stats.withColumnRenamed("last_ts", "created_ts")


def find_tied_documents(audit: DataFrame) -> DataFrame:
    """Return documents with multiple audit rows at their latest ``created_ts``, with the ``tied_rows`` count."""
    return (
        get_last_action_stats(audit)
        .filter("tied_rows > 1")
        .select("document_id", "created_ts", "tied_rows")
    )


def get_latest_audit_rows(audit: DataFrame) -> DataFrame:
    """Return all audit rows at each document's latest timestamp, with the counts from ``get_last_action_stats``."""
    latest_df = join_lookup(
        audit.filter(isnotnull("created_ts")),
        get_last_action_stats(audit),
        ["document_id", "created_ts"],
        "inner",
    )
    return latest_df.select(*AUDIT.columns, "tied_rows", "audit_rows")


def get_billable_demands(
    cases: DataFrame,
    metadata: DataFrame,
    templates: DataFrame,
    timestamp_col: str,
    columns: Sequence[str],
    snapshot_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the given mart columns for every billable demand with a non-null ``timestamp_col``."""
    source_columns = {
        column: _RAW_COLUMN_NAMES.get(column, column) for column in columns
    }
    states = (
        metadata.filter(isnotnull(timestamp_col))
        .groupBy("document_id", *snapshot_keys)
        .agg(state_at(timestamp_col).alias("state"))
    )
    demands = get_current_cases(
        cases,
        [name for name in source_columns.values() if name in CASES.types],
        snapshot_keys,
    ).join(
        states.select("document_id", *snapshot_keys, "state.*"),
        ["document_id", *snapshot_keys],
    )
    column_exprs = {
        name: (
            from_epoch(_MART_TIMESTAMP_COLUMNS[name])
            if name in _MART_TIMESTAMP_COLUMNS
            else col(source_columns[name])
        )
        for name in columns
    }
    return filter_billable(demands, templates, snapshot_keys).select(
        *(expr.alias(name) for name, expr in column_exprs.items()), *snapshot_keys
    )


def uploaded_mart(
    cases: DataFrame,
    metadata: DataFrame,
    templates: DataFrame,
    columns: Sequence[str] = (),
    snapshot_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per billable uploaded demand, including archived ones. Pass ``columns`` to prune the scan."""
    return get_billable_demands(
        cases,
        metadata,
        templates,
        UPLOADED_TS,
        columns or DEMANDS_UPLOADED.columns,
        snapshot_keys,
    )


def with_last_action(demands: DataFrame, audit: DataFrame) -> DataFrame:
    """Add each demand's latest archive reason and comment, defaulting to ''. Ties produce one row per audit row.

    Partial aggregation keeps only a document's latest notes in each task, so superseded comments are not shuffled.
    Only documents with ties are joined back to the audit rows. That join is salted to avoid skew from large ties.
    """
    valid_audit = audit.dropna(subset=["document_id", "created_ts"])
    notes = struct(*_ARCHIVE_NOTE_COLUMNS)
    latest_notes = valid_audit.groupBy("document_id").agg(
        F.max(struct("created_ts", notes.alias("notes")))["notes"].alias("last")
    )
    tied_documents = materialize(
        find_tied_documents(audit).withColumn(
            "pieces", ceil(col("tied_rows") / TIED_ROWS_PER_CHUNK)
        )
    )
    tied_notes = join_lookup(
        valid_audit, tied_documents, ["document_id", "created_ts"], "inner"
    ).select(
        "document_id",
        pmod(xxhash64(*audit.columns), "pieces").alias("piece"),
        notes.alias("tied"),
    )
    return (
        demands.join(latest_notes, "document_id", "left")
        .join(tied_documents.select("document_id", "pieces"), "document_id", "left")
        .withColumn("piece", explode_outer(sequence(lit(0), col("pieces") - 1)))
        .join(tied_notes, ["document_id", "piece"], "left")
        .filter("piece IS NULL OR tied IS NOT NULL")
        .select(
            *demands.columns,
            *(
                coalesce(coalesce("tied", "last")[column], lit("")).alias(column)
                for column in _ARCHIVE_NOTE_COLUMNS
            ),
        )
    )


def archived_mart(
    cases: DataFrame,
    metadata: DataFrame,
    templates: DataFrame,
    audit: DataFrame,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return billable archived demands, optionally limited to ``columns``, plus their latest reason and comment."""
    columns = columns or [
        column
        for column in DEMANDS_ARCHIVED.columns
        if column not in _ARCHIVE_NOTE_COLUMNS
    ]
    return with_last_action(
        get_billable_demands(cases, metadata, templates, ARCHIVED_TS, columns), audit
    )


def count_by_month_and_firm(
    mart: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    """Count mart rows by firm and month of ``timestamp_col``."""
    return mart.groupBy(month_of(timestamp_col).alias("month"), "sending_firm").agg(
        count("*").alias(output_col)
    )


def summarize_marts(uploaded_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Count uploads and archives by month and firm. Null firms do not match in the join, so they stay separate."""
    upload_counts = count_by_month_and_firm(
        uploaded_df, "demand_uploaded_date", "uploaded"
    )
    archive_counts = count_by_month_and_firm(
        archived_df, "demand_archived_date", "archived"
    )
    return upload_counts.join(archive_counts, ["month", "sending_firm"], "full").fillna(
        0
    )


def event_state_aggregates() -> list[Column]:
    """Return metadata aggregates for the template ID and timestamp of a document's ``upload`` and ``archive``."""

    def build_event_struct(timestamp_col: str) -> Column:
        state = state_at(timestamp_col)
        return struct(
            state["demand_template_id"].alias("demand_template_id"),
            state[timestamp_col].alias("event_ts"),
        )

    return [
        build_event_struct(UPLOADED_TS).alias("upload"),
        build_event_struct(ARCHIVED_TS).alias("archive"),
    ]


def get_demand_states(cases: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the summary inputs per document: ``sending_firm`` and the ``event_state_aggregates`` columns."""
    firms = get_current_cases(cases, ["sending_firm"]).select(
        "document_id", "sending_firm"
    )
    return firms.join(
        metadata.groupBy("document_id").agg(*event_state_aggregates()), "document_id"
    )


def build_summary_entries(
    states: DataFrame, templates: DataFrame, tied_documents: DataFrame
) -> DataFrame:
    """Explode ``get_demand_states`` output into one summary entry per billable upload or archive.

    For a document in ``tied_documents`` (see ``find_tied_documents``), the archive counts once per tied row.
    """
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    events = array(
        struct("upload.*", one.alias("uploaded"), zero.alias("archived")),
        struct(
            "archive.*",
            zero.alias("uploaded"),
            coalesce("tied_rows", one).alias("archived"),
        ),
    )
    entries = states.join(tied_documents, "document_id", "left").select(
        "sending_firm", inline(events)
    )
    return filter_billable(entries.filter(isnotnull("event_ts")), templates).select(
        month_of(from_epoch("event_ts")).alias("month"),
        "sending_firm",
        "uploaded",
        "archived",
    )


def negate_entries(entries: DataFrame) -> DataFrame:
    """Negate the upload and archive counts to retract the given entries."""
    return entries.withColumns(
        {"uploaded": -col("uploaded"), "archived": -col("archived")}
    )


def sum_entries(entries: DataFrame) -> DataFrame:
    """Sum summary rows or entries, dropping all-zero totals. Null firms keep separate upload and archive rows."""
    null_firm_side = when(isnull("sending_firm"), col("uploaded") != 0).alias("side")
    totals = entries.groupBy("month", "sending_firm", null_firm_side).agg(
        F.sum("uploaded").alias("uploaded"), F.sum("archived").alias("archived")
    )
    return totals.drop("side").filter("uploaded != 0 OR archived != 0")


def summarize_raw_tables(
    cases: DataFrame, metadata: DataFrame, templates: DataFrame, audit: DataFrame
) -> DataFrame:
    """Compute the same result as ``summarize_marts`` in a single pass over each raw table."""
    return sum_entries(
        build_summary_entries(
            get_demand_states(cases, metadata), templates, find_tied_documents(audit)
        )
    )


def read_uploaded(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the uploaded mart from stored tables, selecting the ID, upload and archive dates, and ``columns``."""
    selected_columns = ["document_id", *_MART_TIMESTAMP_COLUMNS, *columns]
    return uploaded_mart(
        *read_tables(spark, data_dir, CASES, METADATA, TEMPLATES), selected_columns
    )


def demands_uploaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice line items: one row per billable demand, using its highest version."""
    return uploaded_mart(*read_tables(spark, data_dir, CASES, METADATA, TEMPLATES))


def demands_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable archived demands with the reason and comment from their latest audit rows."""
    return archived_mart(*read_tables(spark, data_dir, *DEMAND_TABLES))


def demands_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals used for invoicing: billable uploads and archives per UTC month and firm."""
    return summarize_raw_tables(*read_tables(spark, data_dir, *DEMAND_TABLES))


def latest_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-version case row and stored row count, without applying billing rules."""
    return get_current_cases(
        read_table(spark, data_dir, CASES), version_rows=count("*")
    )


def latest_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each template's current client-level (non-billable) flag, whether it ever changed, and demand count."""
    templates, metadata = read_tables(spark, data_dir, TEMPLATES, METADATA)
    client_level = is_client_level("template_name")
    current_templates = get_current_templates(
        templates, flag_changed=F.min(client_level) != F.max(client_level)
    )
    demand_counts = metadata.groupBy(
        col("demand_template_id").alias("template_id")
    ).agg(count_distinct("document_id").alias("demand_count"))
    return current_templates.join(demand_counts, "template_id", "left").select(
        "template_id",
        "version",
        "template_name",
        when(col("client_level"), "YES").otherwise("NO").alias("client_level_flag"),
        "flag_changed",
        coalesce("demand_count", lit(0)).alias("demand_count"),
    )


def latest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's latest archive actions. A ``tied_rows`` count above 1 would block a mart refresh."""
    return get_latest_audit_rows(read_table(spark, data_dir, AUDIT))
