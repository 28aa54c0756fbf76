"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs run the
standard yearly reporting run (``YEAR_2024``) unless given other parameters.
Jobs that keep results write them below a fresh folder under the session's
``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.config import YEAR_2024, RunParams
from tillsight.functions.dates import whole_days, ts_literal
from tillsight.operators import branches as B
from tillsight.operators.cluster_model import ClusterModel
from tillsight.operators import clustering as C
from tillsight.operators import customers as U
from tillsight.operators import households as H
from tillsight.operators import lines as L
from tillsight.operators import metrics as M
from tillsight.operators import reports as R
from tillsight.operators import scoring as S
from tillsight.operators import visits as V
from tillsight.operators.kmeans import compare_counts
from tillsight.plans import forecasts
from tillsight.plans import restatement
from tillsight.plans import segmentation as P
from tillsight.plans import snapshots as N
from tillsight.plans.history import SegmentHistory
from tillsight.operators.lines import window_condition
from tillsight.session import new_run_dir, require_utc
from tillsight.sources.sinks import read_back, write_and_read, write_table
from tillsight.sources.tables import Inputs, read_inputs, read_table, validate_inputs


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    require_utc(spark)
    return read_inputs(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    require_utc(spark)
    return read_table(spark, data_dir, "trx_lines")


def _stages(spark, data_dir, params: RunParams = YEAR_2024) -> P.Stages:
    return P.stages(_inputs(spark, data_dir), params)


# ---------------------------------------------------------------- lines

def filter_date_range(spark, data_dir, params: RunParams = YEAR_2024):
    """Raw lines inside the analysis window (all columns, duplicates kept)."""
    return L.filter_date_range(_lines(spark, data_dir), params.start, params.end)


def filter_transaction_types(spark, data_dir, params: RunParams = YEAR_2024):
    """Raw lines whose type is exactly 'Sale' or 'Refund'."""
    return L.filter_transaction_types(_lines(spark, data_dir), params.rules)


def dedup_trx_lines(spark, data_dir):
    """Distinct till lines with the earliest load time of their copies."""
    return L.dedup_trx_lines(_lines(spark, data_dir))


def line_values(spark, data_dir, params: RunParams = YEAR_2024):
    """Raw lines with their signed value."""
    return L.with_line_values(_lines(spark, data_dir), params.rules)


def clean_trx_lines(spark, data_dir, params: RunParams = YEAR_2024):
    """Cleaned lines of the window, written as a table."""
    out = new_run_dir(spark, "clean_trx_lines")
    return write_and_read(spark, L.clean_trx_lines(_lines(spark, data_dir), params), f"{out}/clean_trx_lines")


def quarantine_bad_lines(spark, data_dir, params: RunParams = YEAR_2024):
    """Write accepted and quarantined raw lines to two tables; return the quarantine."""
    out = new_run_dir(spark, "quarantine_bad_lines")
    accepted, quarantined = L.split_bad_lines(_lines(spark, data_dir), params.rules)
    write_table(accepted, f"{out}/accepted_lines")
    return write_and_read(spark, quarantined, f"{out}/quarantined_lines")


# ------------------------------------------------------------ customers

def exclude_test_users(spark, data_dir, params: RunParams = YEAR_2024):
    return U.exclude_test_users(_inputs(spark, data_dir).states, params.rules)


def dedup_customer_master(spark, data_dir):
    return U.dedup_customer_master(_inputs(spark, data_dir).states)


def customer_directory(spark, data_dir, params: RunParams = YEAR_2024):
    i = _inputs(spark, data_dir)
    return U.customer_directory(i.states, i.loyalty, params.rules)


def title_case_names(spark, data_dir):
    return U.title_case_names(_inputs(spark, data_dir).states)


def predict_gender(spark, data_dir, params: RunParams = YEAR_2024):
    i = _inputs(spark, data_dir)
    return U.predict_gender(i.states, i.first_names, params.rules)


def predict_gender_library(spark, data_dir):
    i = _inputs(spark, data_dir)
    return U.library_gender(i.states, i.first_names)


def customer_age(spark, data_dir, params: RunParams = YEAR_2024):
    return U.customer_age(_inputs(spark, data_dir).states, params.as_of)


def parse_customer_dates(spark, data_dir):
    i = _inputs(spark, data_dir)
    return U.parse_customer_dates(i.states, i.loyalty)


def normalize_branch_no(spark, data_dir):
    return U.normalize_branch_no(_inputs(spark, data_dir).states)


def customer_profiles(spark, data_dir, params: RunParams = YEAR_2024):
    """Customer profiles, written as a table."""
    i = _inputs(spark, data_dir)
    out = new_run_dir(spark, "customer_profiles")
    profiles = U.customer_profiles(i.states, i.loyalty, i.first_names, params.resolved())
    return write_and_read(spark, profiles, f"{out}/profiles")


def first_row_customer_dedup(spark, data_dir):
    i = _inputs(spark, data_dir)
    return U.first_row_customer_dedup(i.states, i.loyalty)


def infer_date_formats(spark, data_dir):
    i = _inputs(spark, data_dir)
    return U.infer_date_formats(i.states, i.loyalty)


# -------------------------------------------------------------- metrics

def rfm_metrics(spark, data_dir, params: RunParams = YEAR_2024):
    return _stages(spark, data_dir, params).metrics()


def _line_metrics(spark, data_dir, params: RunParams):
    lines = L.clean_trx_lines(_lines(spark, data_dir), params)
    return M.customer_line_metrics(L.receipt_summary(lines), params.as_of)


def recency_per_customer(spark, data_dir, params: RunParams = YEAR_2024):
    return _line_metrics(spark, data_dir, params).select("customer_id", "last_date", "recency")


def frequency_per_customer(spark, data_dir, params: RunParams = YEAR_2024):
    return _line_metrics(spark, data_dir, params).select("customer_id", "frequency")


def monetary_per_customer(spark, data_dir, params: RunParams = YEAR_2024):
    return _line_metrics(spark, data_dir, params).select("customer_id", "monetary")


def _stored_metrics(spark, data_dir, job: str, params: RunParams = YEAR_2024) -> DataFrame:
    """Customer metrics written once, so fills and medians read a stored table."""
    return write_and_read(spark, rfm_metrics(spark, data_dir, params), f"{new_run_dir(spark, job)}/metrics")


def fill_score_inputs(spark, data_dir, params: RunParams = YEAR_2024):
    return M.fill_score_inputs(_stored_metrics(spark, data_dir, "fill_score_inputs", params))


def impute_median_features(spark, data_dir, params: RunParams = YEAR_2024):
    return M.impute_median_features(_stored_metrics(spark, data_dir, "impute_median_features", params))


def tenure_fill_report(spark, data_dir, params: RunParams = YEAR_2024):
    return M.tenure_fill_report(rfm_metrics(spark, data_dir, params))


def approx_median_tenure_fill(spark, data_dir, params: RunParams = YEAR_2024):
    return M.approx_median_tenure_fill(_stored_metrics(spark, data_dir, "approx_median_tenure_fill", params))


# -------------------------------------------------------------- scoring

def _scored(spark, data_dir, job: str, params: RunParams = YEAR_2024) -> DataFrame:
    metrics = _stored_metrics(spark, data_dir, job, params)
    return S.with_rule_segment(S.rfm_scores(metrics, params.rules), params.rules)


def rfm_scores(spark, data_dir, params: RunParams = YEAR_2024):
    return _scored(spark, data_dir, "rfm_scores", params).select(*S.SCORE_COLUMNS)


def rule_segments(spark, data_dir, params: RunParams = YEAR_2024):
    return _scored(spark, data_dir, "rule_segments", params).select(
        "customer_id", "r_score", "f_score", "m_score", "l_score", "total_score", "segment")


def score_grid(spark, data_dir, params: RunParams = YEAR_2024):
    return S.score_grid(_scored(spark, data_dir, "score_grid", params))


def segment_distribution(spark, data_dir, params: RunParams = YEAR_2024):
    return R.segment_distribution(_scored(spark, data_dir, "segment_distribution", params), params.rules)


def segment_spend_summary(spark, data_dir, params: RunParams = YEAR_2024):
    return R.segment_spend_summary(_scored(spark, data_dir, "segment_spend_summary", params))


def approx_spend_quartiles(spark, data_dir, params: RunParams = YEAR_2024):
    return R.approx_spend_quartiles(_scored(spark, data_dir, "approx_spend_quartiles", params))


def top_customers_by_spend(spark, data_dir, params: RunParams = YEAR_2024):
    return R.top_customers_by_spend(_scored(spark, data_dir, "top_customers_by_spend", params))


def unknown_customers(spark, data_dir, params: RunParams = YEAR_2024):
    st = _stages(spark, data_dir, params)
    return R.unknown_customers(st.receipts, st.inputs.states, st.inputs.loyalty)


# ------------------------------------------------------------- branches

def branch_lookup(spark, data_dir):
    return B.branch_lookup(_inputs(spark, data_dir).branches)


def _attached(st: P.Stages) -> DataFrame:
    metrics = st.metrics().select("customer_id")
    with_no = metrics.join(st.profiles.select("customer_id", "branch_no"), "customer_id", "left")
    return B.attach_branch_name(with_no, st.lookup())


def attach_branch_name(spark, data_dir, params: RunParams = YEAR_2024):
    return _attached(_stages(spark, data_dir, params)).select("customer_id", "branch_no", "branch_name")


def branch_line_counts(spark, data_dir, params: RunParams = YEAR_2024):
    return B.branch_line_counts(L.receipt_summary(L.clean_trx_lines(_lines(spark, data_dir), params)))


def home_branch(spark, data_dir, params: RunParams = YEAR_2024):
    return B.home_branch(branch_line_counts(spark, data_dir, params))


def unresolved_branch_lines(spark, data_dir, params: RunParams = YEAR_2024):
    st = _stages(spark, data_dir, params)
    unresolved = _attached(st).where("branch_name is null").select("customer_id")
    unresolved = write_and_read(spark, unresolved, f"{new_run_dir(spark, 'unresolved_branch_lines')}/customers")
    return B.unresolved_branch_lines(st.clean, unresolved)


def _backfilled(st: P.Stages) -> DataFrame:
    home = B.home_branch(B.branch_line_counts(st.receipts))
    return B.backfill_branch_name(_attached(st), home, st.lookup())


def backfill_branch_name(spark, data_dir, params: RunParams = YEAR_2024):
    return _backfilled(_stages(spark, data_dir, params)).select(
        "customer_id", "branch_no", "branch_name", "branch_source")


def branch_name_sources(spark, data_dir, params: RunParams = YEAR_2024):
    return B.branch_name_sources(_backfilled(_stages(spark, data_dir, params)), spark)


def approx_customers_per_branch(spark, data_dir, params: RunParams = YEAR_2024):
    return R.approx_customers_per_branch(L.clean_trx_lines(_lines(spark, data_dir), params))


# ----------------------------------------------------- whole job, reports

def segment_customers(spark, data_dir, params: RunParams = YEAR_2024):
    """The whole job with K-Means; writes the customer table and segment counts."""
    result = P.segment_customers(spark, _inputs(spark, data_dir), params,
                                 new_run_dir(spark, "segment_customers"), with_clusters=True)
    return result.customers


def segment_customers_rules_only(spark, data_dir, params: RunParams = YEAR_2024):
    """The whole job without clustering; writes the customer table and segment counts."""
    result = P.segment_customers(spark, _inputs(spark, data_dir), params,
                                 new_run_dir(spark, "segment_customers_rules_only"), with_clusters=False)
    return result.customers


def _rules_only_table(spark, data_dir, job: str, params: RunParams = YEAR_2024) -> DataFrame:
    st = P.materialize(spark, _stages(spark, data_dir, params), new_run_dir(spark, job))
    return P.rules_only_table(st.metrics(), st)


def segment_counts(spark, data_dir, params: RunParams = YEAR_2024, output_dir: str | None = None):
    """This run's segment counts, kept in the run history below ``output_dir``.

    Runs that share an output folder build one history; a rerun replaces its
    own rows.  Without one the run gets a fresh folder.
    """
    result = P.segment_customers(spark, _inputs(spark, data_dir), params,
                                 output_dir or new_run_dir(spark, "segment_counts"), with_clusters=False)
    return result.counts


def segment_demographics(spark, data_dir, params: RunParams = YEAR_2024):
    return R.segment_demographics(_rules_only_table(spark, data_dir, "segment_demographics", params))


def branch_segment_mix(spark, data_dir, params: RunParams = YEAR_2024):
    return R.branch_segment_mix(_rules_only_table(spark, data_dir, "branch_segment_mix", params))


def preview_customers(spark, data_dir, params: RunParams = YEAR_2024):
    return R.preview_customers(_rules_only_table(spark, data_dir, "preview_customers", params))


def input_audit(spark, data_dir, params: RunParams = YEAR_2024):
    """Row counts of each input and of the main stages; fails on unusable inputs.

    The till lines are counted on their way into the cleaned table, so they are read once.
    """
    raw = _inputs(spark, data_dir)
    inputs = validate_inputs(raw)
    window = window_condition(F.col("date"), params.start, params.end)
    read, retained = Observation(), Observation()
    lines = inputs.trx_lines.observe(read, F.count("*").alias("all"), F.count_if(F.lit(True) if window is None else window).alias("in_range"))
    clean = L.clean_trx_lines(lines, params.resolved(), inputs.trx_lines.count()).observe(retained, F.count("*").alias("lines"))
    clean = write_and_read(spark, clean, f"{new_run_dir(spark, 'input_audit')}/clean_trx_lines")
    counts = {
        "states": inputs.states.count(),
        "loyalty": 0 if raw.loyalty is None else raw.loyalty.count(),
        "trx_lines": read.get["all"],
        "branches": 0 if raw.branches is None else raw.branches.count(),
        "lines_in_range": read.get["in_range"],
        "lines_retained": retained.get["lines"],
        "customers_out": clean.select("customer_id").where("customer_id is not null").distinct().count(),
    }
    return R.input_audit(spark, counts)


def late_arrival_report(spark, data_dir):
    return R.late_arrival_report(_lines(spark, data_dir))


# ------------------------------------------------------------ clustering

def _kmeans(spark, data_dir, job: str, params: RunParams = YEAR_2024) -> tuple[C.KMeansRun, DataFrame, str]:
    out = new_run_dir(spark, job)
    metrics = write_and_read(spark, rfm_metrics(spark, data_dir, params), f"{out}/metrics")
    return C.KMeansRun(spark, metrics, params.resolved(), f"{out}/kmeans"), metrics, out


def standardize_features(spark, data_dir, params: RunParams = YEAR_2024):
    metrics = _stored_metrics(spark, data_dir, "standardize_features", params)
    return C.standardize_features(M.impute_median_features(metrics))


def kmeans_clusters(spark, data_dir, params: RunParams = YEAR_2024):
    """Cluster assignment with distances; the fitted centres are saved with the run."""
    run, _, out = _kmeans(spark, data_dir, "kmeans_clusters", params)
    write_table(run.saved_centres(), f"{out}/kmeans_centres")
    return write_and_read(spark, run.clusters(), f"{out}/kmeans_clusters")


def kmeans_segments(spark, data_dir, params: RunParams = YEAR_2024):
    run, _, out = _kmeans(spark, data_dir, "kmeans_segments", params)
    return write_and_read(spark, run.segments(), f"{out}/kmeans_segments")


def cluster_centroids(spark, data_dir, params: RunParams = YEAR_2024):
    run, _, out = _kmeans(spark, data_dir, "cluster_centroids", params)
    return write_and_read(spark, run.centroids(), f"{out}/cluster_centroids")


def rank_and_label_clusters(spark, data_dir, params: RunParams = YEAR_2024):
    metrics = _stored_metrics(spark, data_dir, "rank_and_label_clusters", params)
    return C.stand_in_segments(metrics, params.rules)


def cluster_segment_counts(spark, data_dir, params: RunParams = YEAR_2024):
    run, _, out = _kmeans(spark, data_dir, "cluster_segment_counts", params)
    segs = write_and_read(spark, run.segments(), f"{out}/kmeans_segments")
    return C.cluster_segment_counts(segs, params.resolved().as_of)


def cluster_report(spark, data_dir, params: RunParams = YEAR_2024):
    st = _stages(spark, data_dir, params)
    out = new_run_dir(spark, "cluster_report")
    st = P.materialize(spark, st, out)
    metrics = write_and_read(spark, st.metrics(), f"{out}/metrics")
    run = C.KMeansRun(spark, metrics, st.params, f"{out}/kmeans")
    segs = write_and_read(spark, run.segments(), f"{out}/kmeans_segments")
    return C.cluster_report(segs, metrics, st.profiles)


def cluster_rule_crosstab(spark, data_dir, params: RunParams = YEAR_2024):
    run, metrics, out = _kmeans(spark, data_dir, "cluster_rule_crosstab", params)
    segs = write_and_read(spark, run.segments(), f"{out}/kmeans_segments")
    rules = S.with_rule_segment(S.rfm_scores(metrics, params.rules), params.rules)
    return C.cluster_rule_crosstab(segs, rules)


# ------------------------------------------------------ runs over time

def _profiles(spark, data_dir, params: RunParams) -> tuple[Inputs, DataFrame]:
    i = _inputs(spark, data_dir)
    return i, U.customer_profiles(i.states, i.loyalty, i.first_names, params.resolved())


def monthly_segment_snapshots(spark, data_dir, year: int = 2024, params: RunParams = YEAR_2024, output_dir: str | None = None):
    """Rule-segment sizes at each month end of ``year``, written one partition per month.

    Years that share ``output_dir`` add up there, and a rerun replaces its own months.
    """
    inputs, profiles = _profiles(spark, data_dir, params)
    runs = N.month_end_runs(year, params)
    sizes = N.monthly_segment_sizes(spark, inputs, profiles, runs)
    out = f"{output_dir or new_run_dir(spark, 'monthly_segment_snapshots')}/snapshots"
    # Sizes are a few rows per month.  Each month has its own folder, so a rerun that finds nobody empties it.
    sizes = write_and_read(spark, sizes, f"{new_run_dir(spark, 'monthly_segment_snapshots')}/sizes")
    for month in runs:
        write_table(sizes.where(F.col("month") == F.lit(month).cast("date")).drop("month").coalesce(1), f"{out}/month={month}")
    return read_back(spark, out, sizes.schema).where(F.year("month") == year).select("month", "segment", "customers")


HALF_YEAR_BEFORE = RunParams(as_of=dt.datetime(2024, 7, 1), start=dt.datetime(2023, 7, 1),
                             end=dt.datetime(2024, 6, 30))


def segment_migration(spark, data_dir, before: RunParams = HALF_YEAR_BEFORE, after: RunParams = YEAR_2024):
    inputs, profiles = _profiles(spark, data_dir, after)
    return N.segment_migration(spark, inputs, profiles, before, after)


NOVEMBER_2024 = RunParams(as_of=dt.datetime(2024, 12, 1), start=dt.datetime(2023, 12, 1), end=dt.datetime(2024, 11, 30))


def churn_watchlist(spark, data_dir, before: RunParams = NOVEMBER_2024, now: RunParams = YEAR_2024, days: int = 90):
    """Good customers of the run before who have not bought for more than ``days`` days, with contact details."""
    inputs, profiles = _profiles(spark, data_dir, now)
    return N.churn_watchlist(spark, inputs, profiles, before, now, days)


def branch_rfm_profile(spark, data_dir, params: RunParams = YEAR_2024):
    """Customers per home branch with their mean recency, frequency, spend and tenure."""
    return R.branch_rfm_profile(_rules_only_table(spark, data_dir, "branch_rfm_profile", params))


def segment_history(spark, data_dir, year: int = 2024, params: RunParams = YEAR_2024, output_dir: str | None = None):
    """Each customer's rule segment as dated intervals over the monthly runs of ``year``.

    The runs are added to the history below ``output_dir`` one by one, so later
    years and single months continue it.
    """
    out = output_dir or new_run_dir(spark, "segment_history")
    inputs, profiles = _profiles(spark, data_dir, params)
    runs = N.month_end_runs(year, params)
    segments = N.segments_for_runs(spark, inputs, profiles, runs).select("run", "customer_id", "segment")
    segments = write_and_read(spark, segments, f"{new_run_dir(spark, 'segment_history')}/segments", ["run"])
    history = SegmentHistory(spark, f"{out}/history")
    for month, run in runs.items():
        history.add_run(run.as_of.date(), segments.where(F.col("run") == F.lit(month).cast("date")))
    return history.read()


def late_line_restatement(spark, data_dir, params: RunParams = YEAR_2024):
    """Customers whose published spend or segment changes with the lines that arrived after the run."""
    inputs = validate_inputs(_inputs(spark, data_dir))
    profiles = U.customer_profiles(inputs.states, inputs.loyalty, inputs.first_names, params)
    return restatement.restate(spark, inputs.trx_lines, profiles, params, new_run_dir(spark, "late_line_restatement"))


def _fitted(spark, data_dir, params: RunParams, out: str) -> C.KMeansRun:
    metrics = write_and_read(spark, rfm_metrics(spark, data_dir, params), f"{out}/metrics")
    return C.KMeansRun(spark, metrics, params, f"{out}/kmeans")


def label_with_saved_clusters(spark, data_dir, fitted: RunParams = NOVEMBER_2024, labelled: RunParams = YEAR_2024, output_dir: str | None = None):
    """Fit and label the customers of one run, save the model, and label a later run from the saved model."""
    out = output_dir or new_run_dir(spark, "label_with_saved_clusters")
    first = _fitted(spark, data_dir, fitted, f"{out}/fit")
    ClusterModel.of(first).save(spark, f"{out}/cluster_model")
    second = ClusterModel.load(spark, f"{out}/cluster_model").label(rfm_metrics(spark, data_dir, labelled))
    dated = lambda rows, run: rows.select(F.lit(run.as_of.date()).alias("run"), "customer_id", "cluster", "cluster_segment")
    return write_and_read(spark, dated(first.segments(), fitted).union(dated(second, labelled)), f"{out}/labels")


def segment_kmeans_stability(spark, data_dir, before: RunParams = NOVEMBER_2024, after: RunParams = YEAR_2024):
    """Each customer's K-Means label in two separately fitted runs, and the share of customers who keep theirs."""
    out = new_run_dir(spark, "segment_kmeans_stability")
    labels = [_fitted(spark, data_dir, run, f"{out}/{name}").segments().select("customer_id", F.col("cluster_segment").alias(f"label_{name}"))
              for name, run in (("before", before), ("after", after))]
    return C.label_stability(write_and_read(spark, labels[0].join(labels[1], "customer_id", "full"), f"{out}/labels"))


def repurchase_propensity(spark, data_dir, cutoff: dt.datetime = dt.datetime(2024, 10, 1), days: int = 90, params: RunParams = YEAR_2024):
    """Each customer's chance of buying within ``days`` after ``cutoff``, and whether they did."""
    return forecasts.repurchase_propensity(_lines(spark, data_dir), cutoff, days, params, new_run_dir(spark, "repurchase_propensity"))


def customer_value_forecast(spark, data_dir, cutoff: dt.datetime = dt.datetime(2024, 1, 1), params: RunParams = YEAR_2024):
    """Each customer's forecast net spend in the year after ``cutoff``, and what they spent."""
    return forecasts.customer_value(_lines(spark, data_dir), cutoff, params, new_run_dir(spark, "customer_value_forecast"))


def choose_cluster_count(spark, data_dir, most: int = 10, params: RunParams = YEAR_2024):
    """How close customers are to their cluster's mean with one to ``most`` K-Means clusters, to check the usual number."""
    out = new_run_dir(spark, "choose_cluster_count")
    metrics = write_and_read(spark, rfm_metrics(spark, data_dir, params), f"{out}/metrics")
    C.check_clusterable(metrics, params.k)
    features = write_and_read(spark, M.impute_median_features(metrics), f"{out}/features")
    points = write_and_read(spark, C.standardize_features(features), f"{out}/standardized")
    splits = compare_counts(points, C.Z_FEATURES, most, params.seed, params.n_init, params.max_iter)
    return spark.createDataFrame(splits, "k int, within_ss double, smallest bigint")


# ------------------------------------------------------ customer behaviour

def cohort_retention(spark, data_dir):
    """Customers by month of first purchase: how many buy again in each later month, and what they spend."""
    return V.cohort_retention(L.clean_trx_lines(_lines(spark, data_dir), RunParams()))


def shared_accounts(spark, data_dir, params: RunParams = YEAR_2024):
    """Accounts that several people seem to use: seen at two branches within half an hour."""
    return V.shared_accounts(L.clean_trx_lines(_lines(spark, data_dir), params))


def segment_outcomes(spark, data_dir, year: int = 2024, months: int = 9, days: int = 90, params: RunParams = YEAR_2024):
    """What each rule segment's customers bought in the 90 days after the monthly runs of January to September."""
    inputs, profiles = _profiles(spark, data_dir, params)
    runs = dict(list(N.month_end_runs(year, params).items())[:months])
    return N.segment_outcomes(spark, inputs, profiles, runs, days)


def household_segments(spark, data_dir, params: RunParams = YEAR_2024):
    """Rule segments of households, whose accounts share an email or a phone; writes each account's household."""
    out = new_run_dir(spark, "household_segments")
    st = P.materialize(spark, _stages(spark, data_dir, params), out)
    households = H.household_accounts(st.profiles, st.receipts, out)
    metrics = write_and_read(spark, H.household_metrics(st.receipts, st.profiles, households, st.params.as_of), f"{out}/household_metrics")
    return H.household_segments(metrics, params.rules)
