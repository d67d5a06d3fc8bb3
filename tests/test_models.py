"""Tests for model accuracy on held-out data, absence of temporal leakage and valid output on edge cases."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from docketry.models import (
    close_time,
    duplicates,
    early_archive,
    forecast,
    linear,
    linkage,
    reasons,
    segments,
    topics,
)
from docketry.operators.quality import conform_to_schema
from docketry.plans.marts import get_current_cases, read_uploaded
from docketry.schemas import AUDIT, CASES, DEMANDS_UPLOADED, REQUESTS, Table
from docketry.sources.tables import read_table
from tests.support import make_df, run_plain_sql, collect_tuples


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def uploaded(large):
    return run_plain_sql(large, "demands_uploaded").to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_early_archive_model_meets_auc_threshold(spark, large, uploaded):
    scored_pdf = (
        early_archive.early_archive_model(spark, large).toPandas().merge(uploaded)
    )
    assert len(scored_pdf) == (uploaded.demand_uploaded_date >= "2024-01-01").sum()
    time_open = scored_pdf.demand_archived_date - scored_pdf.demand_uploaded_date
    assert scored_pdf.archived_early.equals(time_open <= pd.Timedelta(days=90))
    uncensored_pdf = scored_pdf[scored_pdf.demand_uploaded_date < "2024-10-01"]
    assert compute_roc_auc(uncensored_pdf.archived_early, uncensored_pdf.score) >= 0.72


def test_learns_synthetic_archive_pattern_and_scores_unseen_categories_neutrally(spark):
    def make_demand(
        document_id: int, coverage: str | None, year: int, days: int
    ) -> dict:
        start = datetime(year, 1, 1)
        dates = {
            "demand_uploaded_date": start,
            "demand_archived_date": start + timedelta(days),
        }
        return {"document_id": str(document_id), "claim_coverage": coverage, **dates}

    train_rows = [make_demand(n, "PD", 2023, 90) for n in range(200)] + [
        make_demand(n, "BI", 2023, 91) for n in range(200, 400)
    ]
    test_rows = [
        make_demand(n, coverage, 2024, 1)
        for n, coverage in enumerate(["PD", "BI", "new", None], start=400)
    ]
    table = Table(
        "demands",
        {**DEMANDS_UPLOADED.types, **dict.fromkeys(early_archive.PREDICTORS, "string")},
    )
    scored_df = early_archive.score_early_archives(
        make_df(spark, table, train_rows + test_rows), "2023-10-01", "2024-01-01"
    )
    assert [
        row.score for row in scored_df.orderBy("document_id").collect()
    ] == pytest.approx([1, 0, 0.5, 0.5], abs=0.1)


def test_future_archive_times_do_not_leak_into_scores(spark, small):
    demands_df = read_uploaded(spark, small, *early_archive.PREDICTORS)
    masked_archive_date = when(
        F.year("demand_uploaded_date") < 2024, col("demand_archived_date")
    )
    full_scores, masked_scores = (
        dict(
            early_archive.score_early_archives(df, "2023-10-01", "2024-01-01")
            .drop("archived_early")
            .collect()
        )
        for df in (
            demands_df,
            demands_df.withColumn("demand_archived_date", masked_archive_date),
        )
    )
    assert full_scores == pytest.approx(masked_scores)


LINEAR_MODELS = [
    (linear.with_probability, LogisticRegression, "id % 3 = 0 AS label"),
    (linear.with_estimate, LinearRegression, "double(id % 3) AS label"),
]


@pytest.mark.parametrize(("predict", "estimator", "label"), LINEAR_MODELS)
def test_fit_drops_empty_hash_buckets_without_changing_scores(
    spark, monkeypatch, predict, estimator, label
):
    feature_counts, original_fit = [], estimator.fit

    def spy_fit(self, df):
        model = original_fit(self, df)
        feature_counts.append(model.numFeatures)
        return model

    def compute_scores() -> dict:
        predictors = [
            "string(nullif(id % 150, 7)) AS firm",
            "nullif(id % 4, 3) / 2 AS share",
        ]
        df = spark.range(0, 900, 1, 2).selectExpr("id", label, *predictors)
        scored_df = predict(
            df.where("id % 150 < 100"), df, ["firm", "share"], "score", shrinkage=1.0
        )
        return dict(scored_df.select("id", "score").collect())

    monkeypatch.setattr(estimator, "fit", spy_fit)
    pruned_scores = compute_scores()
    assert feature_counts[0] <= 101
    monkeypatch.setattr(
        linear._FeatureEncoder, "transform", lambda self, df: self.hasher.transform(df)
    )
    assert pruned_scores == pytest.approx(compute_scores(), abs=1e-9)


@pytest.mark.parametrize(
    ("predict", "label"), [(predict, label) for predict, _, label in LINEAR_MODELS]
)
def test_predicts_mean_label_when_no_predictor_is_known(spark, predict, label):
    train_df = spark.range(90).selectExpr("string(NULL) AS firm", label)
    test_df = spark.range(2).selectExpr("string(nullif(id, 0)) AS firm")
    mean = train_df.agg(avg(col("label").cast("double"))).first()[0]
    scored_df = predict(train_df, test_df, ["firm"], "score", shrinkage=1.0)
    assert [row.score for row in scored_df.collect()] == pytest.approx([mean, mean])


def test_close_time_model_beats_training_median_baseline(spark, large):
    requests_pdf = run_plain_sql(large, "reportable_requests").to_pandas()
    hours = (requests_pdf.closed - requests_pdf.created) / pd.Timedelta(hours=1)
    median = hours[(requests_pdf.closed < "2024-01-01") & (hours > 0)].median()
    result_pdf = close_time.request_close_time_model(spark, large).toPandas()
    is_holdout = requests_pdf.created >= "2024-01-01"
    expected = dict(
        zip(requests_pdf.request_id[is_holdout], hours.where(hours > 0)[is_holdout])
    )
    assert dict(zip(result_pdf.request_id, result_pdf.actual_hours)) == pytest.approx(
        expected, nan_ok=True
    )
    model_error, baseline_error = (
        np.log(prediction / result_pdf.actual_hours).abs().mean()
        for prediction in (result_pdf.predicted_hours, median)
    )
    assert model_error <= 0.8 * baseline_error


def test_close_time_model_trains_only_on_requests_closed_before_cutoff(spark):
    def make_request(
        request_id: int, request_type: str | None, year: int, hours: float
    ) -> dict:
        start = datetime(year, 6, 1)
        times = {
            "request_created_datetime": start,
            "customer_close_datetime": start + timedelta(hours=hours),
        }
        return {
            "request_id": request_id,
            "request_type": request_type,
            "number_of_claimants": math.nan,
            **times,
        }

    type_durations = [("quick", 10), ("slow", 1_000), ("quick", 9_000), ("slow", -5)]
    train_rows = [
        make_request(n, request_type, 2023, hours)
        for n, (request_type, hours) in enumerate(type_durations * 100)
    ]
    test_rows = [
        make_request(n, request_type, 2024, 0)
        for n, request_type in enumerate(["quick", "slow", "new", None], start=400)
    ]
    result_df = close_time.predict_close_times(
        make_df(spark, REQUESTS, train_rows + test_rows), "2024-01-01"
    )
    actual, predicted = zip(
        *result_df.orderBy("request_id").drop("request_id").collect()
    )
    assert actual == (None,) * 4
    assert predicted == pytest.approx((10, 1_000, 100, 100), rel=0.1)


def test_duplicate_request_model_meets_auc_threshold(spark, large):
    scored_pdf = duplicates.duplicate_request_model(spark, large).toPandas().dropna()
    assert compute_roc_auc(scored_pdf.duplicate_request, scored_pdf.score) >= 0.9


def test_fingerprint_recency_uses_only_strictly_earlier_requests(spark):
    month_day_by_id = {1: (1, 1), 2: (1, 1), 3: (1, 5), 4: (6, 1)}
    requests = [
        {
            "request_id": request_id,
            "request_created_datetime": datetime(2024, *month_day),
            "reporting_claim_number": "ab-12",
        }
        for request_id, month_day in month_day_by_id.items()
    ]
    recency = collect_tuples(
        duplicates.compute_fingerprint_recency(make_df(spark, REQUESTS, requests)),
        "request_id",
        "claim",
        "policy",
    )
    assert set(recency) == {
        (1, None, None),
        (2, None, None),
        (3, "recently", None),
        (4, "long ago", None),
    }


def test_archive_reason_model_meets_accuracy_threshold(spark, large):
    inferred_pdf = (
        reasons.archive_reason_model(spark, large)
        .toPandas()
        .dropna(subset="stated_reason")
    )
    assert (inferred_pdf.stated_reason == inferred_pdf.predicted_reason).mean() >= 0.78


@pytest.mark.parametrize(
    ("examples", "expected"), [(0, None), (1, "settled"), (2, "suit filed")]
)
def test_reason_prediction_uses_training_labels_and_is_case_insensitive(
    spark, examples, expected
):
    train_rows = [
        ("p1", 0, "Settled", "offer accepted"),
        ("p2", 0, " Suit  FILED", "complaint served"),
    ][:examples]
    test_rows = [
        ("a", None, "New", "Complaint"),
        ("b", 0, " ", "COMPLAINT"),
        ("c", 0, None, "\xa0"),
    ]
    columns = (
        "audit_record_id",
        "created_ts",
        "last_archive_reason",
        "last_archive_comment",
    )
    audit_df = make_df(
        spark, AUDIT, [dict(zip(columns, row)) for row in train_rows + test_rows]
    )
    assert set(collect_tuples(reasons.infer_reasons(audit_df, "2024-01-01"))) == {
        ("a", "new", expected),
        ("b", None, expected),
    }


def test_predicts_rare_reason_despite_class_imbalance(spark):
    audit_df = spark.range(110_000).selectExpr(
        "string(id) AS audit_record_id",
        "if(id < 100000, 0, NULL) AS created_ts",
        "if(id % 1000 = 0, 'Client deceased', if(id % 2 = 0, 'Settled', 'Withdrawn')) AS last_archive_reason",
        "concat('file closed, ', if(id % 1000 = 0, 'estate', if(id % 2 = 0, 'paid', 'left'))) AS last_archive_comment",
    )
    inferred_df = reasons.infer_reasons(
        conform_to_schema(audit_df, AUDIT), "2024-01-01"
    )
    expected = {"client deceased": 10, "settled": 4_990, "withdrawn": 5_000}
    assert collect_tuples(inferred_df, "stated_reason", "predicted_reason") == {
        (reason, reason): n for reason, n in expected.items()
    }


def test_forecast_beats_last_month_baseline(spark, large, uploaded):
    counts = uploaded.groupby(
        [uploaded.demand_uploaded_date.dt.strftime("%Y-%m"), "sending_firm"]
    ).size()
    result_pdf = forecast.firm_volume_forecast(spark, large).toPandas()
    assert (
        len(result_pdf)
        == 3
        * uploaded[uploaded.demand_uploaded_date < "2024-10-01"].sending_firm.nunique()
    )
    assert list(result_pdf.uploaded) == [
        counts.get(key, 0) for key in zip(result_pdf.month, result_pdf.sending_firm)
    ]
    baseline = result_pdf.sending_firm.map(counts["2024-09"]).fillna(0)
    assert (result_pdf.forecast - result_pdf.uploaded).abs().sum() < (
        baseline - result_pdf.uploaded
    ).abs().sum()


def test_forecast_matches_volume_of_steady_new_and_dormant_firms(spark):
    months = {
        "steady": [*range(1, 11)] * 4,
        "new": [9] * 6,
        "dormant": [1],
        "later": [11],
        None: [9],
    }
    demands = [
        {"sending_firm": firm, "demand_uploaded_date": datetime(2024, month, 1)}
        for firm in months
        for month in months[firm]
    ]
    october_df = forecast.forecast_uploads(
        make_df(spark, DEMANDS_UPLOADED, demands), "2024-10"
    ).where("month = '2024-10'")
    expected = {"steady": 4, "new": 6, "dormant": 0}
    assert dict(
        october_df.select("sending_firm", "forecast").collect()
    ) == pytest.approx(expected, abs=0.01)


def test_future_uploads_do_not_leak_into_forecast(spark, small):
    demands_df = read_uploaded(spark, small, "sending_firm")
    full_forecast, truncated_forecast = (
        {
            (row.sending_firm, row.month): row.forecast
            for row in forecast.forecast_uploads(df, "2024-10").collect()
        }
        for df in (
            demands_df,
            demands_df.where("demand_uploaded_date < timestamp_ntz'2024-10-01'"),
        )
    )
    assert full_forecast == pytest.approx(truncated_forecast)


def test_segments_meet_explained_variance_threshold(spark, large, uploaded):
    segments_pdf = (
        segments.firm_segments(spark, large).toPandas().set_index("sending_firm")
    )
    demand_counts = uploaded.sending_firm.value_counts()
    assert (
        segments_pdf.demand_count.to_dict()
        == demand_counts[demand_counts >= 5].to_dict()
    )
    shares = (
        pd.crosstab(uploaded.sending_firm, uploaded.claim_coverage)
        .div(demand_counts, axis=0)
        .loc[segments_pdf.index]
    )
    within_cluster_sse = (
        (shares - shares.groupby(segments_pdf.segment_no).transform("mean"))
        .pow(2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.55 * (shares - shares.mean()).pow(2).sum().sum()


def test_firms_with_equal_profiles_share_a_segment(spark):
    demands = [
        {"sending_firm": firm, "claim_coverage": "BI"}
        for firm in "a" * 5 + "b" * 9 + "c" * 4
    ]
    segments_df = segments.cluster_firms_by_coverage(
        make_df(spark, DEMANDS_UPLOADED, demands)
    )
    assert set(collect_tuples(segments_df)) == {("a", 5, 0), ("b", 9, 0)}


@pytest.mark.parametrize(
    ("query", "is_valid"),
    [
        (early_archive.early_archive_model, lambda row: 0 <= row.score <= 1),
        (
            close_time.request_close_time_model,
            lambda row: 0 < row.predicted_hours < math.inf,
        ),
        (duplicates.duplicate_request_model, lambda row: 0 <= row.score <= 1),
        (
            reasons.archive_reason_model,
            lambda row: row.predicted_reason in ("settled", "suit filed", "ÉtÉ"),
        ),
        (forecast.firm_volume_forecast, lambda row: 0 <= row.forecast < math.inf),
        (segments.firm_segments, lambda row: 0 <= row.segment_no <= 3),
        (
            linkage.client_record_linkage,
            lambda row: row.demand_mentions + row.request_mentions >= 1,
        ),
        (
            topics.archive_comment_topics,
            lambda row: bool(row.top_terms) == (row.topic_no != topics.NO_TOPIC)
            and 0 < row.comment_share <= 1,
        ),
    ],
)
def test_models_return_valid_output_for_edge_case_rows(
    spark, awkward_dir, query, is_valid
):
    rows = query(spark, awkward_dir).collect()
    assert rows and all(map(is_valid, rows))


def test_linkage_matches_name_variants_but_not_ambiguous_mentions(spark):
    # All people and claims are fictional.
    demands = [
        ("Zoë O'Hara", "k1", "A-1"),
        ("Maria Stone", "k2", "B-2"),
        ("Mario Stone", "k3", "B-2"),
    ]
    mentions = [
        ("O'Hara, Zoe", "a1", "Other", "d0"),
        ("Z. OHara", "A 1", "Other", "d0"),
        ("ohara zoe", None, "ACME", "d0"),
        ("Zoe Oharra", "TBD", "Acme", "d0"),
        ("Maria Stnoe", "B-2", "Other", "d1"),
        ("M. Stone", "B-2", "Acme", None),
        ("Zoë O'Hara", "C-3", "Third", None),
    ]
    cases = [
        {
            "document_id": f"d{n}",
            "client_name": name,
            "client_id": client,
            "claim_number": claim,
            "customer_id": "c",
        }
        | {"sending_firm": "Acme", "recipient_carrier": "North", "loss_state": "TX"}
        for n, (name, client, claim) in enumerate(demands)
    ]
    requests = [
        {
            "request_id": n,
            "client_names": name,
            "reporting_claim_number": claim,
            "firm_name": firm,
        }
        | {"reporting_carrier": "North", "accident_state": "tx"}
        for n, (name, claim, firm, _) in enumerate(mentions)
    ]
    linked_df = linkage.link_clients(
        make_df(spark, CASES, cases), make_df(spark, REQUESTS, requests)
    )
    expected = {f"d{n}": f"demand:d{n}:1" for n in range(3)}
    expected |= {
        str(n): f"demand:{mention[3]}:1" if mention[3] else f"request:{n}:1"
        for n, mention in enumerate(mentions)
    }
    assert dict(linked_df.select("record_id", "client_key").collect()) == expected


def test_linkage_meets_precision_and_recall_thresholds_with_masked_client_ids(
    spark, large
):
    cases_df = get_current_cases(read_table(spark, large, CASES))
    masked_df = cases_df.withColumn("client_id", lit(None).cast("string"))
    linked_df = linkage.link_clients(masked_df, read_table(spark, large, REQUESTS))
    joined_df = linked_df.join(cases_df, col("record_id") == col("document_id"))
    labeled_pdf = joined_df.select("client_key", "client_id").dropna().toPandas()
    predicted_pairs, actual_pairs, true_positives = (
        sum(math.comb(size, 2) for size in labeled_pdf.groupby(keys).size())
        for keys in ("client_key", "client_id", list(labeled_pdf))
    )
    assert (
        true_positives / predicted_pairs >= 0.98
        and true_positives / actual_pairs >= 0.95
    )


def test_topic_model_separates_synthetic_topics(spark):
    # All comments are fictional.
    payment_comments = [
        "Check received",
        "check received today",
        "Settlement check received",
    ]
    court_comments = ["Complaint filed", "complaint filed downtown"]
    comments = [("Settled", comment) for comment in payment_comments * 3] + [
        ("Suit filed", comment) for comment in court_comments * 3
    ]
    comments += [
        (None, "Check received.\nComplaint filed; check received today"),
        ("Settled", "✔"),
    ]
    audit_rows = [
        {
            "audit_record_id": str(n),
            "last_archive_reason": reason,
            "last_archive_comment": comment,
        }
        for n, (reason, comment) in enumerate(comments)
    ]
    topics_df = topics.extract_comment_topics(
        make_df(spark, AUDIT, audit_rows * 2), topics=2
    )
    assert set(
        collect_tuples(
            topics_df, "typical_phrase", "comment_count", "comment_share", "main_reason"
        )
    ) == {
        ("check received today", 10, 10 / 17, "settled"),
        ("complaint filed", 7, 7 / 17, "suit filed"),
        (None, 1, 1 / 17, "settled"),
    }


def test_topic_model_counts_all_comments_with_large_vocabulary(spark):
    term_expr = "concat('qq', translate(string(id div 2), '0123456789', 'abcdefghij'))"
    audit_df = spark.range(60_010).selectExpr(
        "string(id) AS audit_record_id",
        f"if(id < 60000, {term_expr}, 'the 12') AS last_archive_comment",
    )
    topic_rows = topics.extract_comment_topics(
        conform_to_schema(audit_df, AUDIT), topics=3
    ).collect()
    assert sum(row.comment_count for row in topic_rows if row.top_terms) == 60_000
    assert [
        (row.topic_no, row.comment_count) for row in topic_rows if not row.top_terms
    ] == [(topics.NO_TOPIC, 10)]
