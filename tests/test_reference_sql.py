"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from reference import duck_rows, same_rows
from starsift.plans import features, ledger, naive_bayes, profiling, sampling, scoring

CASES = {
    "project_columns": (profiling.project_columns, profiling.PROJECT_COLUMNS_SQL),
    "drop_null_rows": (profiling.drop_null_rows, profiling.DROP_NULL_ROWS_SQL),
    "filter_verified": (profiling.filter_verified, profiling.FILTER_VERIFIED_SQL),
    "filter_rating": (profiling.filter_rating, profiling.FILTER_RATING_SQL),
    "label_signed": (profiling.label_signed, profiling.LABEL_SIGNED_SQL),
    "label_named": (profiling.label_named, profiling.LABEL_NAMED_SQL),
    "label_mapped": (profiling.label_mapped, profiling.LABEL_MAPPED_SQL),
    "combine_text": (profiling.combine_text, profiling.COMBINE_TEXT_SQL),
    "missing_text_rows": (profiling.missing_text_rows, profiling.MISSING_TEXT_ROWS_SQL),
    "dedup_rows": (profiling.dedup_rows, profiling.DEDUP_ROWS_SQL),
    "duplicate_count": (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    "null_counts": (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    "value_counts": (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    "row_value_counts": (profiling.row_value_counts, profiling.ROW_VALUE_COUNTS_SQL),
    "rating_distribution": (profiling.rating_distribution, profiling.RATING_DISTRIBUTION_SQL),
    "sentiment_distribution": (profiling.sentiment_distribution, profiling.SENTIMENT_DISTRIBUTION_SQL),
    "verified_share": (profiling.verified_share, profiling.VERIFIED_SHARE_SQL),
    "missing_text_count": (profiling.missing_text_count, profiling.MISSING_TEXT_COUNT_SQL),
    "preview_rows": (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    "split_train_val_test": (sampling.split_train_val_test, sampling.SPLIT_TRAIN_VAL_TEST_SQL),
    "split_train_test": (sampling.split_train_test, sampling.SPLIT_TRAIN_TEST_SQL),
    "split_stratified": (sampling.split_stratified, sampling.SPLIT_STRATIFIED_SQL),
    "sample_fraction": (sampling.sample_fraction, sampling.SAMPLE_FRACTION_SQL),
    "balanced_weights": (sampling.balanced_weights, sampling.BALANCED_WEIGHTS_SQL),
    "assign_folds": (sampling.assign_folds, sampling.ASSIGN_FOLDS_SQL),
    "downsample_majority": (sampling.downsample_majority, sampling.DOWNSAMPLE_MAJORITY_SQL),
    "rebalance_classes": (sampling.rebalance_classes, sampling.REBALANCE_CLASSES_SQL),
    "transform_heldout": (features.transform_heldout, features.TRANSFORM_HELDOUT_SQL),
    "analyze_tokens": (features.analyze_tokens_query, features.ANALYZE_TOKENS_SQL),
    "fit_vocabulary": (features.fit_vocabulary, features.FIT_VOCABULARY_SQL),
    "top_vocabulary": (features.top_vocabulary, features.TOP_VOCABULARY_SQL),
    "bag_of_words": (features.bag_of_words, features.BAG_OF_WORDS_SQL),
    "tfidf": (features.tfidf, features.TFIDF_SQL),
    "nb_multinomial": (naive_bayes.nb_multinomial, naive_bayes.NB_MULTINOMIAL_SQL),
    "nb_complement": (naive_bayes.nb_complement, naive_bayes.NB_COMPLEMENT_SQL),
    "nb_bernoulli": (naive_bayes.nb_bernoulli, naive_bayes.NB_BERNOULLI_SQL),
    "confusion_matrix": (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    "accuracy": (scoring.accuracy, scoring.ACCURACY_SQL),
    "weighted_metrics": (scoring.weighted_metrics, scoring.WEIGHTED_METRICS_SQL),
    "macro_metrics": (scoring.macro_metrics, scoring.MACRO_METRICS_SQL),
    "classification_report": (scoring.classification_report, scoring.CLASSIFICATION_REPORT_SQL),
    "binarize_labels": (scoring.binarize_labels, scoring.BINARIZED_SQL),
    "auc_per_class": (scoring.auc_per_class, scoring.AUC_PER_CLASS_SQL),
    "auc_ovr_macro": (scoring.auc_ovr_macro, scoring.AUC_OVR_MACRO_SQL),
    "evaluate_score_runs": (scoring.evaluate_score_runs, scoring.EVALUATE_SCORE_RUNS_SQL),
    "rank_results": (ledger.rank_results, ledger.RANK_RESULTS_SQL),
    "ledger_leaderboard": (ledger.ledger_leaderboard, ledger.LEDGER_LEADERBOARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    got = [tuple(r) for r in query(spark, data_dir).collect()]
    ok, why = same_rows(got, duck_rows(sql, data_dir))
    assert ok, f"{name} on {which}: {why}"
