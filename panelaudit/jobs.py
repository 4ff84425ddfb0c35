"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the delivered tables as ``<name>.parquet`` (the term and
revolving panels, ``column_mapping``, ``products``, ``variable_dictionary`` and
``attestations``).  Panel checks run on the panel loaded for the shipped term
product (``TL01``) or revolving product (``RC01``); the product codes are
arguments of the underlying functions, these jobs only fix the defaults.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.operators import workout
from panelaudit.plans import affected_accounts, consistency, credit_losses, data_quality, evidence, findings, model_panel, portfolio, revolving, runs, scores, term, tracking
from panelaudit.sources import storage
from panelaudit.sources.panel import load_panel, load_renamed, prepare_panel, rename_to_canonical, type_validation_report
from panelaudit.sources.tables import read_dictionary, read_product, read_table
from panelaudit.streaming import record_counts

TERM_PRODUCT = "TL01"
REVOLVING_PRODUCT = "RC01"

Job = Callable[[SparkSession, str], DataFrame]


def _named(job: Job, check: Callable) -> Job:
    job.__name__ = check.__name__
    job.__qualname__ = check.__name__
    job.__doc__ = check.__doc__
    return job


def on_panel(check: Callable[[DataFrame], DataFrame], product: str = TERM_PRODUCT) -> Job:
    """Job running ``check`` on the loaded panel of ``product``."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return check(load_panel(spark, data_dir, product))
    return _named(job, check)


def on_panel_with_dictionary(check: Callable[..., DataFrame], product: str = TERM_PRODUCT) -> Job:
    """Job running ``check(panel, dictionary)`` on the loaded panel of ``product``."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        dictionary = read_dictionary(spark, data_dir)
        return check(load_panel(spark, data_dir, product, dictionary=dictionary), dictionary)
    return _named(job, check)


def load_term_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded term panel (renamed, validated, months normalized, flags filled, filters applied)."""
    return load_panel(spark, data_dir, TERM_PRODUCT)


def term_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type of each mapped term-panel column against its declared dictionary type."""
    return type_validation_report(spark, load_renamed(spark, data_dir, TERM_PRODUCT), read_dictionary(spark, data_dir))


# Panel profile
panel_profile = on_panel_with_dictionary(data_quality.panel_profile)
duplicate_keys = on_panel(data_quality.duplicate_keys)
revolving_panel_profile = on_panel_with_dictionary(data_quality.panel_profile, REVOLVING_PRODUCT)
revolving_duplicate_keys = on_panel(data_quality.duplicate_keys, REVOLVING_PRODUCT)
term_suspense_share = on_panel(data_quality.suspense_share)
late_arrivals = on_panel(data_quality.late_arrivals)


def revolving_suspense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the revolving product's records and balance that matched no account, by month."""
    product = read_product(spark, data_dir, REVOLVING_PRODUCT)
    unmatched = prepare_panel(rename_to_canonical(read_table(spark, data_dir, "revolving_suspense"), product.mapping), product)
    return data_quality.unmatched_share(load_panel(spark, data_dir, REVOLVING_PRODUCT), unmatched)


# Model-ready panel
model_ready_panel = on_panel(model_panel.model_ready_panel)
target_reconciliation = on_panel(model_panel.target_reconciliation)
default_vintages = on_panel(model_panel.default_vintages)
delinquency_migration = on_panel(model_panel.delinquency_migration)

# Credit losses
balance_rollforward = on_panel(credit_losses.balance_rollforward)
lifetime_exit_rates = on_panel(credit_losses.lifetime_exit_rates)
recovery_development = on_panel(credit_losses.recovery_development)
credit_conversion_factors = on_panel(credit_losses.credit_conversion_factors, REVOLVING_PRODUCT)
score_calibration = on_panel(scores.score_calibration)
expected_credit_loss = on_panel(credit_losses.expected_credit_loss)

# Accounts at fault
account_impact = on_panel(affected_accounts.account_impact)
example_histories = on_panel(affected_accounts.example_histories)

# Column quality
required_columns = on_panel_with_dictionary(data_quality.required_columns)
missing_rate = on_panel_with_dictionary(data_quality.missing_rate)
missing_matrix = on_panel_with_dictionary(data_quality.missing_matrix)
below_minimum = on_panel_with_dictionary(data_quality.below_minimum)
record_count_trend = on_panel(data_quality.record_count_trend)
record_count_drop = on_panel(data_quality.record_count_drop)
outliers_iqr = on_panel_with_dictionary(data_quality.outliers_iqr)
outliers_zscore = on_panel_with_dictionary(data_quality.outliers_zscore)
type_mismatch = on_panel_with_dictionary(data_quality.type_mismatch)
series_anomaly = on_panel(data_quality.series_anomaly)

# Default logic, performance level, open date
dpd_missing = on_panel(consistency.dpd_missing)
dpd_missing_at_chargeoff = on_panel(consistency.dpd_missing_at_chargeoff)
repeat_defaults = on_panel(consistency.repeat_defaults)
default_rate_trend = on_panel(consistency.default_rate_trend)
cycle_dpd_mismatch = on_panel(consistency.cycle_dpd_mismatch)
level_mix = on_panel(consistency.level_mix)
functional_share = on_panel(consistency.functional_share)
open_date_missing = on_panel(consistency.open_date_missing)
opened_after_observation = on_panel(consistency.opened_after_observation)
negative_age = on_panel(consistency.negative_age)

# Terminal events
closure_reversal = on_panel(consistency.closure_reversal)
chargeoff_reversal = on_panel(consistency.chargeoff_reversal)
closed_with_balance = on_panel(consistency.closed_with_balance)
chargeoff_after_closure = on_panel(consistency.chargeoff_after_closure)
chargeoff_not_closed = on_panel(consistency.chargeoff_not_closed)
chargeoff_before_open = on_panel(consistency.chargeoff_before_open)
closure_trend = on_panel(consistency.closure_trend)
chargeoff_trend = on_panel(consistency.chargeoff_trend)

# Balance, recovery, rate
negative_balance = on_panel(consistency.negative_balance)
delinquent_zero_balance = on_panel(consistency.delinquent_zero_balance)
default_balance_missing = on_panel(consistency.default_balance_missing)
negative_recovery = on_panel(consistency.negative_recovery)
recovery_trend = on_panel(consistency.recovery_trend)
recovery_without_default = on_panel(consistency.recovery_without_default)
zero_interest = on_panel(consistency.zero_interest)
extreme_interest = on_panel(consistency.extreme_interest)
balance_trend = on_panel(consistency.balance_trend)
interest_trend = on_panel(consistency.interest_trend)
low_recovery_months = on_panel(consistency.low_recovery_months)

# Default balance and time to default
negative_default_balance = on_panel(consistency.negative_default_balance)
default_balance_gap = on_panel(consistency.default_balance_gap)
zero_default_balance = on_panel(consistency.zero_default_balance)
time_to_default_missing = on_panel(consistency.time_to_default_missing)
negative_time_to_default = on_panel(consistency.negative_time_to_default)
time_to_default_trend = on_panel(consistency.time_to_default_trend)

# Post-default workout
workout_window = on_panel(workout.workout_window)
workout_recovery = on_panel(workout.workout_recovery)
workout_recovery_imputed = on_panel(workout.workout_recovery_imputed)
recovery_pattern = on_panel(workout.recovery_pattern)

# Origination and restructuring
balance_over_loan_value = on_panel(consistency.balance_over_loan_value)
loan_value_changes = on_panel(consistency.loan_value_changes)
loan_value_trend = on_panel(consistency.loan_value_trend)
booked_amount_changes = on_panel(consistency.booked_amount_changes)
booked_vs_loan_value = on_panel(consistency.booked_vs_loan_value)
restructure_trend = on_panel(consistency.restructure_trend)
unflagged_term_change = on_panel(consistency.unflagged_term_change)

# Term products
maturity_missing = on_panel(term.maturity_missing)
maturity_before_open = on_panel(term.maturity_before_open)
matured_but_open = on_panel(term.matured_but_open)
maturity_changes = on_panel(term.maturity_changes)
term_distribution = on_panel(term.term_distribution)
term_growth = on_panel(term.term_growth)
negative_remaining_term = on_panel(term.negative_remaining_term)
term_identity = on_panel(term.term_identity)
remaining_vs_maturity = on_panel(term.remaining_vs_maturity)

# Revolving products
limit_missing = on_panel(revolving.limit_missing, REVOLVING_PRODUCT)
limit_not_positive = on_panel(revolving.limit_not_positive, REVOLVING_PRODUCT)
limit_extreme = on_panel(revolving.limit_extreme, REVOLVING_PRODUCT)
utilization_distribution = on_panel(revolving.utilization_distribution, REVOLVING_PRODUCT)
limit_jumps = on_panel(revolving.limit_jumps, REVOLVING_PRODUCT)

# Score alignment
score_segments = on_panel(scores.score_segments)
score_monotonicity = on_panel(scores.score_monotonicity)
score_heatmap = on_panel(scores.score_heatmap)
score_extremes = on_panel(scores.score_extremes)
score_missing = on_panel(scores.score_missing)
score_drift = on_panel(scores.score_drift)
score_discrimination = on_panel(scores.score_discrimination)
segment_default_trend = on_panel(scores.segment_default_trend)
segment_crossings = on_panel(scores.segment_crossings)

# Account tracking
last_state = on_panel(tracking.last_state)
right_censoring = on_panel(tracking.right_censoring)
attrition_trend = on_panel(tracking.attrition_trend)
attrition_spikes = on_panel(tracking.attrition_spikes)
single_record_accounts = on_panel(tracking.single_record_accounts)
record_gaps = on_panel(tracking.record_gaps)
incomplete_months = on_panel(tracking.incomplete_months)
censored_profile = on_panel(tracking.censored_profile)
left_censoring = on_panel(tracking.left_censoring)
post_default_coverage = on_panel(tracking.post_default_coverage)
exit_classification = on_panel(tracking.exit_classification)
approx_balance_quantiles = on_panel(consistency.approx_balance_quantiles)


# Streaming
def streaming_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month of the term panel read as a stream of deliveries (checkpointed)."""
    return record_counts.streaming_record_counts(spark, data_dir, TERM_PRODUCT)


# Attestations, tags and names
def attestation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """High findings for products whose default definition or data quality nobody confirmed."""
    return findings.attestation_findings(read_table(spark, data_dir, "attestations"),
                                         read_table(spark, data_dir, "products"))


def latest_attestation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest answer per product and question, and whether any answer confirmed."""
    return findings.latest_attestations(read_table(spark, data_dir, "attestations"))


def tag_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attestation findings with their parameters followed by the variable's dictionary tags."""
    dictionary = findings.dictionary_frame(spark, read_dictionary(spark, data_dir))
    tagged = findings.tag_downstream(attestation_findings(spark, data_dir), dictionary)
    return tagged.select("product_code", "check_id", "variable", "impact", "downstream")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attestation findings with the display name of their variable."""
    dictionary = findings.dictionary_frame(spark, read_dictionary(spark, data_dir))
    named = findings.display_names(attestation_findings(spark, data_dir), dictionary)
    return named.select("product_code", "check_id", "variable", "display_variable")


# Category calls (gated checks included)
def _category(categories: tuple[str, ...], product: str = TERM_PRODUCT) -> Job:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return runs.category_findings(spark, data_dir, categories, product)
    job.__doc__ = f"Findings of the {', '.join(categories)} checks on the panel of {product}."
    return job


data_quality_findings = _category(("data_quality",))
consistency_findings = _category(("consistency",))
score_alignment_findings = _category(("score_alignment",))
account_tracking_findings = _category(("account_tracking",))
trend_findings = _category(("trends",))
term_product_findings = _category(("term",))
revolving_product_findings = _category(("revolving",), REVOLVING_PRODUCT)


# Full runs and their tables
def term_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full validation of the term product, written to the shared folder; the ordered findings."""
    return runs.validation_run(spark, data_dir, TERM_PRODUCT)


def revolving_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full validation of the revolving product, written to the shared folder; the ordered findings."""
    return runs.validation_run(spark, data_dir, REVOLVING_PRODUCT)


def portfolio_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full validation of every delivered product into one store; one status row per product."""
    return portfolio.portfolio_validation_run(spark, data_dir)


def write_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write both shipped products; one row per product and written table with its row count."""
    spark_tables = []
    out_dir = storage.run_dir(spark, "results")
    for product in (TERM_PRODUCT, REVOLVING_PRODUCT):
        runs.validation_run(spark, data_dir, product, out_dir)
        for table in ("findings", "issues", "summary", "metrics", "examples", "cases"):
            path = f"{out_dir}/{table}"
            rows = spark.read.parquet(f"{path}/product={product}").agg(F.count("*").alias("count"))
            spark_tables.append(rows.select(F.lit(product).alias("product"), F.lit(table).alias("table"), F.lit(path).alias("path"),
                                              F.col("count").alias("rows")))
    out = spark_tables[0]
    for t in spark_tables[1:]:
        out = out.unionByName(t)
    return out


def _term_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_findings(spark, data_dir, TERM_PRODUCT)[1]


def order_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term run's findings with their report position."""
    return _term_run_findings(spark, data_dir)


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the term run with tags joined as text."""
    return findings.issue_log(_term_run_findings(spark, data_dir))


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts of the term run by joined tags and impact, with a total row."""
    return findings.issue_summary(findings.issue_log(_term_run_findings(spark, data_dir)))


def impact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline High, Medium and Low counts of the term run."""
    return findings.impact_totals(_term_run_findings(spark, data_dir))


def high_impact_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example rows of the term run's High issues."""
    return runs.run_high_impact_examples(spark, data_dir, TERM_PRODUCT)


def high_impact_examples_with_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example rows of the term run's High issues, with every example-giving row rule configured as High."""
    impacts = {check_id: "High" for check_id in evidence.EXAMPLE_CHECKS}
    return runs.run_high_impact_examples(spark, data_dir, TERM_PRODUCT, impacts)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series behind the term product's charts as one long metrics table."""
    dictionary = read_dictionary(spark, data_dir)
    panel = load_panel(spark, data_dir, TERM_PRODUCT, dictionary=dictionary)
    return evidence.metric_series(panel, dictionary, TERM_PRODUCT, "term")


def case_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole history of the first offending term account per check."""
    dictionary = read_dictionary(spark, data_dir)
    return evidence.case_histories(load_panel(spark, data_dir, TERM_PRODUCT, dictionary=dictionary), dictionary)


def example_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty hit rows in key order per example-giving check on the term panel."""
    dictionary = read_dictionary(spark, data_dir)
    panel = load_panel(spark, data_dir, TERM_PRODUCT, dictionary=dictionary)
    return evidence.example_rows(panel, dictionary, outliers=data_quality.outliers_iqr(panel, dictionary))
