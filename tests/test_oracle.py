"""Every job with a reference SQL statement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from panelaudit import jobs
from panelaudit.plans import consistency_sql as C
from panelaudit.plans import data_quality_sql as D
from panelaudit.plans import findings_sql as F
from panelaudit.plans import scores_sql as S
from panelaudit.plans import term_sql as T
from panelaudit.plans import tracking_sql as K
from panelaudit.sources import panel_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = {
    "load_panel": (jobs.load_term_panel, panel_sql.LOAD_PANEL_SQL),
    "panel_profile": (jobs.panel_profile, D.PANEL_PROFILE_SQL),
    "duplicate_keys": (jobs.duplicate_keys, D.DUPLICATE_KEYS_SQL),
    "revolving_panel_profile": (jobs.revolving_panel_profile, D.REVOLVING_PANEL_PROFILE_SQL),
    "revolving_duplicate_keys": (jobs.revolving_duplicate_keys, D.REVOLVING_DUPLICATE_KEYS_SQL),
    "term_suspense_share": (jobs.term_suspense_share, D.SUSPENSE_SHARE_SQL),
    "late_arrivals": (jobs.late_arrivals, D.LATE_ARRIVALS_SQL),
    "latest_attestation": (jobs.latest_attestation, F.LATEST_ATTESTATION_SQL),
    "attestation_findings": (jobs.attestation_findings, F.ATTESTATION_FINDINGS_SQL),
    "missing_rate": (jobs.missing_rate, D.MISSING_RATE_SQL),
    "missing_matrix": (jobs.missing_matrix, D.MISSING_MATRIX_SQL),
    "below_minimum": (jobs.below_minimum, D.BELOW_MINIMUM_SQL),
    "record_count_trend": (jobs.record_count_trend, D.RECORD_COUNT_TREND_SQL),
    "record_count_drop": (jobs.record_count_drop, D.RECORD_COUNT_DROP_SQL),
    "outliers_iqr": (jobs.outliers_iqr, D.OUTLIERS_IQR_SQL),
    "outliers_zscore": (jobs.outliers_zscore, D.OUTLIERS_ZSCORE_SQL),
    "series_anomaly": (jobs.series_anomaly, D.SERIES_ANOMALY_SQL),
    "dpd_missing": (jobs.dpd_missing, C.DPD_MISSING_SQL),
    "dpd_missing_at_chargeoff": (jobs.dpd_missing_at_chargeoff, C.DPD_MISSING_AT_CHARGEOFF_SQL),
    "repeat_defaults": (jobs.repeat_defaults, C.REPEAT_DEFAULTS_SQL),
    "default_rate_trend": (jobs.default_rate_trend, C.DEFAULT_RATE_TREND_SQL),
    "cycle_dpd_mismatch": (jobs.cycle_dpd_mismatch, C.CYCLE_DPD_MISMATCH_SQL),
    "level_mix": (jobs.level_mix, C.LEVEL_MIX_SQL),
    "functional_share": (jobs.functional_share, C.FUNCTIONAL_SHARE_SQL),
    "open_date_missing": (jobs.open_date_missing, C.OPEN_DATE_MISSING_SQL),
    "opened_after_observation": (jobs.opened_after_observation, C.OPENED_AFTER_OBSERVATION_SQL),
    "negative_age": (jobs.negative_age, C.NEGATIVE_AGE_SQL),
    "closure_reversal": (jobs.closure_reversal, C.CLOSURE_REVERSAL_SQL),
    "chargeoff_reversal": (jobs.chargeoff_reversal, C.CHARGEOFF_REVERSAL_SQL),
    "closed_with_balance": (jobs.closed_with_balance, C.CLOSED_WITH_BALANCE_SQL),
    "chargeoff_after_closure": (jobs.chargeoff_after_closure, C.CHARGEOFF_AFTER_CLOSURE_SQL),
    "chargeoff_not_closed": (jobs.chargeoff_not_closed, C.CHARGEOFF_NOT_CLOSED_SQL),
    "chargeoff_before_open": (jobs.chargeoff_before_open, C.CHARGEOFF_BEFORE_OPEN_SQL),
    "closure_trend": (jobs.closure_trend, C.CLOSURE_TREND_SQL),
    "chargeoff_trend": (jobs.chargeoff_trend, C.CHARGEOFF_TREND_SQL),
    "negative_balance": (jobs.negative_balance, C.NEGATIVE_BALANCE_SQL),
    "delinquent_zero_balance": (jobs.delinquent_zero_balance, C.DELINQUENT_ZERO_BALANCE_SQL),
    "default_balance_missing": (jobs.default_balance_missing, C.DEFAULT_BALANCE_MISSING_SQL),
    "negative_recovery": (jobs.negative_recovery, C.NEGATIVE_RECOVERY_SQL),
    "recovery_trend": (jobs.recovery_trend, C.RECOVERY_TREND_SQL),
    "recovery_without_default": (jobs.recovery_without_default, C.RECOVERY_WITHOUT_DEFAULT_SQL),
    "zero_interest": (jobs.zero_interest, C.ZERO_INTEREST_SQL),
    "extreme_interest": (jobs.extreme_interest, C.EXTREME_INTEREST_SQL),
    "balance_trend": (jobs.balance_trend, C.BALANCE_TREND_SQL),
    "interest_trend": (jobs.interest_trend, C.INTEREST_TREND_SQL),
    "low_recovery_months": (jobs.low_recovery_months, C.LOW_RECOVERY_MONTHS_SQL),
    "negative_default_balance": (jobs.negative_default_balance, C.NEGATIVE_DEFAULT_BALANCE_SQL),
    "default_balance_gap": (jobs.default_balance_gap, C.DEFAULT_BALANCE_GAP_SQL),
    "zero_default_balance": (jobs.zero_default_balance, C.ZERO_DEFAULT_BALANCE_SQL),
    "time_to_default_missing": (jobs.time_to_default_missing, C.TIME_TO_DEFAULT_MISSING_SQL),
    "negative_time_to_default": (jobs.negative_time_to_default, C.NEGATIVE_TIME_TO_DEFAULT_SQL),
    "time_to_default_trend": (jobs.time_to_default_trend, C.TIME_TO_DEFAULT_TREND_SQL),
    "balance_over_loan_value": (jobs.balance_over_loan_value, C.BALANCE_OVER_LOAN_VALUE_SQL),
    "loan_value_changes": (jobs.loan_value_changes, C.LOAN_VALUE_CHANGES_SQL),
    "loan_value_trend": (jobs.loan_value_trend, C.LOAN_VALUE_TREND_SQL),
    "booked_amount_changes": (jobs.booked_amount_changes, C.BOOKED_AMOUNT_CHANGES_SQL),
    "booked_vs_loan_value": (jobs.booked_vs_loan_value, C.BOOKED_VS_LOAN_VALUE_SQL),
    "restructure_trend": (jobs.restructure_trend, C.RESTRUCTURE_TREND_SQL),
    "unflagged_term_change": (jobs.unflagged_term_change, C.UNFLAGGED_TERM_CHANGE_SQL),
    "maturity_missing": (jobs.maturity_missing, T.MATURITY_MISSING_SQL),
    "maturity_before_open": (jobs.maturity_before_open, T.MATURITY_BEFORE_OPEN_SQL),
    "matured_but_open": (jobs.matured_but_open, T.MATURED_BUT_OPEN_SQL),
    "maturity_changes": (jobs.maturity_changes, T.MATURITY_CHANGES_SQL),
    "term_distribution": (jobs.term_distribution, T.TERM_DISTRIBUTION_SQL),
    "term_growth": (jobs.term_growth, T.TERM_GROWTH_SQL),
    "negative_remaining_term": (jobs.negative_remaining_term, T.NEGATIVE_REMAINING_TERM_SQL),
    "term_identity": (jobs.term_identity, T.TERM_IDENTITY_SQL),
    "remaining_vs_maturity": (jobs.remaining_vs_maturity, T.REMAINING_VS_MATURITY_SQL),
    "limit_missing": (jobs.limit_missing, T.LIMIT_MISSING_SQL),
    "limit_not_positive": (jobs.limit_not_positive, T.LIMIT_NOT_POSITIVE_SQL),
    "limit_extreme": (jobs.limit_extreme, T.LIMIT_EXTREME_SQL),
    "utilization_distribution": (jobs.utilization_distribution, T.UTILIZATION_DISTRIBUTION_SQL),
    "limit_jumps": (jobs.limit_jumps, T.LIMIT_JUMPS_SQL),
    "score_segments": (jobs.score_segments, S.SCORE_SEGMENTS_SQL),
    "score_monotonicity": (jobs.score_monotonicity, S.SCORE_MONOTONICITY_SQL),
    "score_extremes": (jobs.score_extremes, S.SCORE_EXTREMES_SQL),
    "score_missing": (jobs.score_missing, S.SCORE_MISSING_SQL),
    "score_drift": (jobs.score_drift, S.SCORE_DRIFT_SQL),
    "last_state": (jobs.last_state, K.LAST_STATE_SQL),
    "right_censoring": (jobs.right_censoring, K.RIGHT_CENSORING_SQL),
    "attrition_trend": (jobs.attrition_trend, K.ATTRITION_TREND_SQL),
    "attrition_spikes": (jobs.attrition_spikes, K.ATTRITION_SPIKES_SQL),
    "single_record_accounts": (jobs.single_record_accounts, K.SINGLE_RECORD_ACCOUNTS_SQL),
    "record_gaps": (jobs.record_gaps, K.RECORD_GAPS_SQL),
    "incomplete_months": (jobs.incomplete_months, K.INCOMPLETE_MONTHS_SQL),
    "censored_profile": (jobs.censored_profile, K.CENSORED_PROFILE_SQL),
    "left_censoring": (jobs.left_censoring, K.LEFT_CENSORING_SQL),
    "post_default_coverage": (jobs.post_default_coverage, K.POST_DEFAULT_COVERAGE_SQL),
    "exit_classification": (jobs.exit_classification, K.EXIT_CLASSIFICATION_SQL),
    "workout_window": (jobs.workout_window, K.WORKOUT_WINDOW_SQL),
    "workout_recovery": (jobs.workout_recovery, K.WORKOUT_RECOVERY_SQL),
    "workout_recovery_imputed": (jobs.workout_recovery_imputed, K.WORKOUT_RECOVERY_IMPUTED_SQL),
    "recovery_pattern": (jobs.recovery_pattern, K.RECOVERY_PATTERN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    data = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data), duck(data), sql)
