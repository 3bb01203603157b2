"""Each query against its reference SQL (DuckDB) on the sf0.01 tables and on the odd copy
with nulls, repeated rows and repeated keys."""

import pytest

from spendlens.plans import billing, forecasting, monitoring, oracles, predictions, series, telemetry
from tests.compare import assert_same

QUERIES = {
    "focus_charge_ingest": billing.focus_charge_ingest,
    "cost_history_ingest": billing.cost_history_ingest,
    "provider_cost_summary": billing.provider_cost_summary,
    "billing_overview": billing.billing_overview,
    "billing_quality_report": billing.billing_quality_report,
    "daily_cost": billing.daily_cost,
    "daily_cost_reconciliation": billing.daily_cost_reconciliation,
    "service_period_change": billing.service_period_change,
    "cost_by_service": billing.cost_by_service,
    "signed_cost_by_service": billing.signed_cost_by_service,
    "charge_missing_profile": billing.charge_missing_profile,
    "charge_duplicate_profile": billing.charge_duplicate_profile,
    "charge_cardinality": billing.charge_cardinality,
    "charge_value_counts": billing.charge_value_counts,
    "charge_cost_describe": billing.charge_cost_describe,
    "cost_sign_breakdown": billing.cost_sign_breakdown,
    "cost_concentration": billing.cost_concentration,
    "top_charges": billing.top_charges,
    "non_usage_charges": billing.non_usage_charges,
    "daily_service_cost": billing.daily_service_cost,
    "daily_provider_cost": billing.daily_provider_cost,
    "resource_cost_report": billing.resource_cost_report,
    "tag_cost_allocation": billing.tag_cost_allocation,
    "billing_report_run": billing.billing_report_run,
    "fitted_model_scoring": predictions.fitted_model_scoring,
    "nightly_monitoring": monitoring.nightly_monitoring,
    "telemetry_to_decision": monitoring.telemetry_to_decision,
    "resource_turnover": billing.resource_turnover,
    "spend_change_drivers": billing.spend_change_drivers,
    "hourly_validation": series.hourly_validation,
    "calendar_features": series.calendar_features,
    "next_hour_target": series.next_hour_target,
    "change_features": series.change_features,
    "trim_edge_buckets": series.trim_edge_buckets,
    "cost_index_summary": series.cost_index_summary,
    "spike_scan": monitoring.spike_scan,
    "extreme_hours": series.extreme_hours,
    "cadence_report": series.cadence_report,
    "model_version_metrics": predictions.model_version_metrics,
    "shadow_promotion_gate": predictions.shadow_promotion_gate,
    "log_record_reasons": predictions.log_record_reasons,
    "latest_per_prediction": predictions.latest_per_prediction,
    "recent_predictions": predictions.recent_predictions,
    "recent_completed": predictions.recent_completed,
    "recent_feature_values": predictions.recent_feature_values,
    "clean_feature_values": predictions.clean_feature_values,
    "prediction_parity": predictions.prediction_parity,
    "attach_actuals": predictions.attach_actuals,
    "collect_actuals": predictions.collect_actuals,
    "vm_summary": telemetry.vm_summary,
    "vm_headroom": telemetry.vm_headroom,
    "vm_buckets": telemetry.vm_buckets,
    "forecasting_features": series.forecasting_features,
    "chronological_split": series.chronological_split,
    "split_summary": series.split_summary,
    "persistence_backtest": forecasting.persistence_backtest,
    "nightly_refit_backtest": forecasting.nightly_refit_backtest,
    "provider_spend_forecast": forecasting.provider_spend_forecast,
    "rolling_mean_backtest": forecasting.rolling_mean_backtest,
    "generalization_gap": forecasting.generalization_gap,
    "rolling_error": forecasting.rolling_error,
    "sustained_degradation": forecasting.sustained_degradation,
    "lag_rolling_features": series.lag_rolling_features,
    "standardize_signals": series.standardize_signals,
    "min_max_scaled_signals": series.min_max_scaled_signals,
    "hourly_integrity": series.hourly_integrity,
    "inference_features": series.inference_features,
    "score_telemetry": predictions.score_telemetry,
    "distribution_shift": monitoring.distribution_shift,
    "version_leaderboard": predictions.version_leaderboard,
    "retraining_dataset": predictions.retraining_dataset,
    "profile_check": monitoring.profile_check,
    "reference_profile_build": monitoring.reference_profile_build,
    "psi_bins": monitoring.psi_bins,
    "drift_report": monitoring.drift_report,
    "performance_report": monitoring.performance_report,
    "retraining_decision": monitoring.retraining_decision,
    "validate_request_features": predictions.validate_request_features,
    "score_requests_batch": predictions.score_requests_batch,
    "fleet_cost_index_5min": telemetry.fleet_cost_index_5min,
    "telemetry_hourly_signal": telemetry.telemetry_hourly_signal,
    "vm_feature_index": telemetry.vm_feature_index,
    "vm_cost_index_summary": telemetry.vm_cost_index_summary,
    "cost_histogram": billing.cost_histogram,
    "two_sample_psi": monitoring.two_sample_psi,
    "multi_feature_policy": monitoring.multi_feature_policy,
}

# Tables whose ordering columns leave ties open: only these columns are compared.
COMPARED_COLUMNS = {"top_charges": ["part", "rank", "label", "cost"]}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    df = QUERIES[name](spark, folder)
    assert_same(df, folder, oracles.ORACLE_SQL[name], COMPARED_COLUMNS.get(name))


def test_every_oracle_has_a_query():
    assert set(oracles.ORACLE_SQL) == set(QUERIES)
