"""Registry of CLI queries, keyed by name. Each query is a function that takes ``(spark, data_dir)``."""

from docketry.jobs.changes import invoice_restatements, uploaded_mart_changes
from docketry.jobs.daily import daily_load
from docketry.jobs.demand_ingest import (
    check_required_fields,
    demand_ingest,
    export_rejects,
    load_metrics,
)
from docketry.jobs.incremental import (
    summary_incremental_refresh,
    upsert_cases,
    upsert_metadata,
    upsert_requests,
)
from docketry.jobs.refresh import curated_requests, refresh_marts
from docketry.jobs.request_ingest import request_ingest
from docketry.models.close_time import request_close_time_model
from docketry.models.duplicates import duplicate_request_model
from docketry.models.early_archive import early_archive_model
from docketry.models.forecast import firm_volume_forecast
from docketry.models.linkage import client_record_linkage
from docketry.models.reasons import archive_reason_model
from docketry.models.segments import firm_segments
from docketry.models.topics import archive_comment_topics
from docketry.plans.audit import build_audit, misplaced_archive_reasons
from docketry.plans.cases import (
    build_cases,
    case_collaborators,
    case_people,
    case_rejects,
    case_warnings,
)
from docketry.plans.marts import (
    demands_archived,
    demands_summary,
    demands_uploaded,
    latest_audit,
    latest_case,
    latest_template,
)
from docketry.plans.metadata import build_metadata
from docketry.plans.requests import (
    build_requests,
    clean_request_money,
    clean_request_times,
)
from docketry.plans.templates import build_templates
from docketry.reports.billing import (
    invoice_review_sample,
    monthly_firm_usage,
    request_to_demand,
    resubmitted_demands,
    summary_rollup,
)
from docketry.reports.demands import (
    archive_reason_mix,
    carrier_ack_times,
    open_backlog,
    overdue_demands,
    time_to_archive_curve,
)
from docketry.reports.firms import (
    attachment_volume,
    firm_growth,
    firm_retention,
    staff_workload,
    top_carriers_per_firm,
)
from docketry.reports.history import (
    audit_version_as_of,
    case_version_changes,
    late_audit_arrivals,
    status_intervals,
)
from docketry.reports.identities import (
    firm_identities,
    firm_name_matches,
    matter_families,
)
from docketry.reports.integrity import (
    billing_reconciliation,
    check_references,
    check_unique_keys,
    demand_exclusions,
    refresh_blockers,
    request_rule_violations,
)
from docketry.reports.requests import (
    assignee_effort,
    open_requests_daily,
    policy_limit_profile,
    request_turnaround,
)
from docketry.reports.sketches import (
    approx_archive_quantiles,
    approx_distinct_clients,
    audit_heavy_hitters,
)
from docketry.reports.templates import pinned_template_drift
from docketry.sources.exports import capped_scan, scan_item_exports
from docketry.sources.report import (
    normalize_field_labels,
    report_field_drift,
    scan_report_pages,
)
from docketry.sources.segmented import scan_segmented

_FUNCTIONS = (
    build_audit,
    misplaced_archive_reasons,
    build_cases,
    case_rejects,
    case_warnings,
    case_people,
    case_collaborators,
    demands_uploaded,
    demands_archived,
    demands_summary,
    latest_case,
    latest_template,
    latest_audit,
    build_metadata,
    build_requests,
    clean_request_money,
    clean_request_times,
    build_templates,
    scan_item_exports,
    capped_scan,
    scan_report_pages,
    normalize_field_labels,
    report_field_drift,
    scan_segmented,
    uploaded_mart_changes,
    invoice_restatements,
    daily_load,
    demand_ingest,
    load_metrics,
    export_rejects,
    check_required_fields,
    upsert_cases,
    upsert_metadata,
    upsert_requests,
    summary_incremental_refresh,
    refresh_marts,
    curated_requests,
    request_ingest,
    monthly_firm_usage,
    summary_rollup,
    resubmitted_demands,
    request_to_demand,
    invoice_review_sample,
    pinned_template_drift,
    open_backlog,
    carrier_ack_times,
    archive_reason_mix,
    overdue_demands,
    time_to_archive_curve,
    firm_growth,
    firm_retention,
    top_carriers_per_firm,
    staff_workload,
    attachment_volume,
    case_version_changes,
    status_intervals,
    audit_version_as_of,
    late_audit_arrivals,
    matter_families,
    firm_identities,
    firm_name_matches,
    check_unique_keys,
    check_references,
    demand_exclusions,
    billing_reconciliation,
    refresh_blockers,
    request_rule_violations,
    request_turnaround,
    open_requests_daily,
    policy_limit_profile,
    assignee_effort,
    approx_distinct_clients,
    approx_archive_quantiles,
    audit_heavy_hitters,
    request_close_time_model,
    duplicate_request_model,
    early_archive_model,
    firm_volume_forecast,
    client_record_linkage,
    archive_reason_model,
    firm_segments,
    archive_comment_topics,
)

QUERIES = {function.__name__: function for function in _FUNCTIONS}
