"""Every query with a SQL equivalent matches DuckDB on typical, edge-case and degenerate datasets."""

import pytest

from featuresweep.queries import (
    classifiers,
    classifiers_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    results,
    results_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    loading.descriptor_csv_scan: loading_sql.CONNECTION_FIELDS,
    loading.descriptor_csv_scan_numeric: loading_sql.BANKNOTE_FIELDS,
    loading.load_connections_validated: loading_sql.LINES_PER_FILE,
    results.metrics_sink: results_sql.RESULTS_WITH_EXPERIMENT,
    results.metrics_upsert: results_sql.CURRENT_RESULTS,
    results.metrics_report_lines: results_sql.REPORT_LINES,
    results.report_import: results_sql.IMPORTED_RESULTS,
    results.sweep_resume_points: results_sql.RESUME_POINTS,
    results.best_feature_count: results_sql.BEST_AND_WORST_K,
    preparation.binarize_label: preparation_sql.BINARY_CLASSES,
    preparation.category_dictionary: preparation_sql.CODES_PER_SET,
    preparation.index_categories: preparation_sql.ENCODED_CATEGORIES,
    preparation.index_label: preparation_sql.PER_SET_AND_TRAINED_LABELS,
    preparation.feature_projection: preparation_sql.NUMERIC_RECORDS,
    preparation.assemble_features: preparation_sql.FEATURE_VECTORS,
    preparation.train_test_split: preparation_sql.SPLIT_ASSIGNMENTS,
    preparation.prepare_mixed_examples: preparation_sql.MIXED_EXAMPLES,
    preparation.prepare_numeric_examples: preparation_sql.NUMERIC_EXAMPLES,
    preparation.scale_standard: preparation_sql.STANDARD_SCALED,
    preparation.scale_minmax: preparation_sql.MIN_MAX_SCALED,
    preparation.normalize_l1: preparation_sql.L1_NORMALIZED,
    preparation.normalize_linf: preparation_sql.LINF_NORMALIZED,
    preparation.normalize_then_scale: preparation_sql.SCALED_L1_NORMALIZED,
    selection.feature_statistics: selection_sql.FEATURE_STATISTICS,
    selection.chi2_scores: selection_sql.CONNECTION_SCORES,
    selection.chi2_scores_continuous: selection_sql.CONTINUOUS_SCORES,
    selection.chi2_scores_bucketed: selection_sql.DECILE_SCORES,
    selection.chi2_top_k: selection_sql.BEST_FEATURES,
    selection.chi2_project: selection_sql.SELECTED_FEATURE_EXAMPLES,
    selection.selection_agreement: selection_sql.SELECTION_AGREEMENT,
    classifiers.nb_train: classifiers_sql.NAIVE_BAYES_PARAMETERS,
    classifiers.nb_predict: classifiers_sql.NAIVE_BAYES_PREDICTIONS,
    evaluation.accuracy: evaluation_sql.CONFUSION_COUNTS,
    evaluation.threshold_curve: evaluation_sql.CURVE_POINTS,
    evaluation.area_under_roc: evaluation_sql.ROC_AUC,
    evaluation.area_under_pr: evaluation_sql.PR_AUC,
    evaluation.f_measure_by_threshold: evaluation_sql.F1_BY_THRESHOLD,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1,
    evaluation.evaluate_and_record: evaluation_sql.AUC_WITH_EXPERIMENT,
    streams.stream_load_connections: streams_sql.LINE_STATUSES,
    streams.stream_chi2_scores: streams_sql.SCORES_PER_SET,
    streams.stream_nb_train: classifiers_sql.NAIVE_BAYES_PARAMETERS,
    streams.stream_daily_accuracy: streams_sql.DAILY_CONFUSION_COUNTS,
    streams.stream_areas: streams_sql.ROC_AND_PR_AUC,
    selection.feature_drift: selection_sql.FEATURE_DISTANCES,
    selection.train_test_overlap: selection_sql.RECORD_OVERLAP,
    evaluation.area_confidence: evaluation_sql.ROC_CONFIDENCE,
}
FITTING_QUERIES = [
    selection.feature_drift,
    preparation.category_dictionary,
    preparation.index_categories,
    preparation.index_label,
    preparation.prepare_mixed_examples,
    preparation.prepare_numeric_examples,
    preparation.scale_standard,
    preparation.scale_minmax,
    selection.chi2_top_k,
    selection.chi2_project,
    selection.selection_agreement,
    classifiers.nb_train,
    classifiers.nb_predict,
    streams.stream_nb_train,
]
SIZE_DEPENDENT_QUERIES = [
    selection.feature_drift,
    evaluation.area_confidence,
    results.metrics_sink,
    results.metrics_report_lines,
    results.report_import,
    results.sweep_resume_points,
    preparation.category_dictionary,
    preparation.index_categories,
    preparation.index_label,
    preparation.prepare_mixed_examples,
    selection.chi2_scores_bucketed,
    classifiers.nb_train,
    evaluation.threshold_curve,
    evaluation.best_f1_threshold,
    evaluation.evaluate_and_record,
    streams.stream_nb_train,
    streams.stream_areas,
]


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("data_dir", ["untrained", "one_class"], indirect=True)
@pytest.mark.parametrize("query", FITTING_QUERIES)
def test_query_matches_sql_with_degenerate_training_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_table_plan(
    spark, odd_dir, everything_is_large, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])
