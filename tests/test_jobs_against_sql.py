"""Check every job that has an exact result against its DuckDB reference query."""

import pytest

from segscore.plans import (
    any_table,
    any_table_sql,
    counselling,
    counselling_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    information,
    information_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    report,
    report_sql,
    score_tables,
    score_tables_sql,
    scoring,
    scoring_sql,
    segmentation,
    segmentation_sql,
    terms,
    terms_sql,
    uploads,
    uploads_sql,
)
from segscore.session import run_concurrently
from segscore.streaming import monitoring as live_monitoring
from segscore.streaming import monitoring_sql as live_monitoring_sql
from segscore.streaming import scoring as live_scoring
from segscore.streaming import scoring_sql as live_scoring_sql
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    preparation.missing_profile: preparation_sql.MISSING_VALUES,
    preparation.column_summary: preparation_sql.COLUMN_ROLES,
    preparation.class_distribution: preparation_sql.STATUS_SHARES,
    preparation.imputation_values: preparation_sql.FILL_VALUES,
    preparation.segment_feature_types: preparation_sql.FEATURE_TYPES_BY_SEGMENT,
    preparation.clean_training_table: preparation_sql.CLEANED_ENROLMENTS,
    segmentation.exact_tree_top_levels: segmentation_sql.TOP_TREE_LEVELS,
    segmentation.best_split_per_feature: segmentation_sql.BEST_SPLITS,
    segmentation.stored_tree_node_audit: segmentation_sql.NODE_AUDIT,
    segmentation.stored_tree_resplit: segmentation_sql.RESPLIT_ROWS,
    encoding.supervised_bin_rules: encoding_sql.BIN_RULES,
    encoding.market_cut_points: encoding_sql.CUTS_BY_MARKET,
    encoding.above_median_flags: encoding_sql.MEDIAN_FLAGS,
    encoding.encoding_rules: encoding_sql.CATEGORY_RULES,
    encoding.one_hot_full: encoding_sql.INDICATOR_ROWS,
    encoding.transform_groups: encoding_sql.VARIABLES_PER_MEMBER,
    encoding.single_model_matrix: encoding_sql.STACKED_FLAGS,
    information.woe_by_variable: information_sql.VARIABLE_WOE,
    information.information_value_report: information_sql.FEATURE_RANKING,
    information.early_warning_indicators: information_sql.WARNING_INDICATORS,
    information.iv_all_levels: information_sql.IV_OVER_ALL_LEVELS,
    information.iv_by_year: information_sql.YEARLY_IV,
    information.leakage_screen: information_sql.TIME_COLUMN_LEAKAGE,
    any_table.screen_any_table: any_table_sql.RETURN_PREDICTORS,
    evaluation.approach_comparison: evaluation_sql.APPROACH_COMPARISON,
    evaluation.approach_recommendation: evaluation_sql.RECOMMENDED_APPROACH,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.auc_by_scope: evaluation_sql.GRADED_AUCS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_CELLS,
    evaluation.market_threshold_tuning: evaluation_sql.THRESHOLDS_BY_MARKET,
    evaluation.best_threshold_all_scores: evaluation_sql.BEST_OBSERVED_THRESHOLDS,
    evaluation.score_decile_table: evaluation_sql.SCORE_DECILES,
    report.insight_report: report_sql.SUMMARY_METRICS,
    scoring.score_applicants: scoring_sql.APPLICANT_SCORES,
    scoring.score_custom_thresholds: scoring_sql.CUSTOM_PREDICTIONS,
    scoring.score_first_rows: scoring_sql.FIRST_ROW_SCORES,
    scoring.apply_stored_encoding: scoring_sql.ALIGNED_FLAGS,
    scoring.prediction_summary: scoring_sql.PREDICTION_COUNTS,
    scoring.policy_comparison: scoring_sql.PREDICTIONS_BY_POLICY,
    uploads.upload_column_check: uploads_sql.HEADER_CHECKS,
    uploads.upload_ingest: uploads_sql.LINE_VALIDATION_RESULTS,
    uploads.score_uploaded_files: uploads_sql.LINE_SCORES,
    counselling.cohort_facts: counselling_sql.SEGMENT_STATS,
    scoring.retune_then_score: scoring_sql.RETUNED_PREDICTIONS,
    uploads.deliver_upload_predictions: uploads_sql.DELIVERED_LINES,
    counselling.top_drivers: counselling_sql.STRONGEST_FACTORS,
    counselling.applicant_risk_factors: counselling_sql.FACTORS_PER_APPLICANT,
    counselling.counselling_list: counselling_sql.APPLICANTS_BY_RISK,
    counselling.market_resource_allocation: counselling_sql.RESOURCES_BY_MARKET,
    monitoring.unseen_categories: monitoring_sql.NEW_CATEGORIES,
    monitoring.population_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.monthly_score_quality: monitoring_sql.MONTHLY_QUALITY,
    monitoring.stored_model_backtest: monitoring_sql.BACKTEST,
    score_tables.latest_prediction_upsert: score_tables_sql.CURRENT_PREDICTIONS,
    score_tables.score_history_backfill: score_tables_sql.HISTORY_BY_MONTH,
    terms.term_refresh_merge: terms_sql.REFRESHED_ENROLMENTS,
    live_scoring.stream_score_applicants: live_scoring_sql.APPLICATION_SCORES,
    live_scoring.stream_daily_predictions: live_scoring_sql.DAILY_COUNTS,
    live_monitoring.stream_threshold_tuning: live_monitoring_sql.TUNED_THRESHOLDS,
    live_monitoring.stream_information_value: live_monitoring_sql.CATEGORY_WOE,
    live_monitoring.stream_outcome_match: live_monitoring_sql.MATCHED_OUTCOMES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_typical_and_edge_case_data(
    spark, small_dir, odd_dir, job
):
    typical, edge_case = run_concurrently(
        spark,
        lambda: job(spark, small_dir).toArrow(),
        lambda: job(spark, odd_dir).toArrow(),
    )
    assert edge_case.num_rows > 0
    assert_same_rows(typical, run_sql(SQL_BY_JOB[job], small_dir))
    assert_same_rows(edge_case, run_sql(SQL_BY_JOB[job], odd_dir))
