"""Registry of all jobs, in pipeline order."""

from spendsift.plans import (
    balancing,
    cleaning,
    dataset,
    diagnostics,
    evaluation,
    experiments,
    features,
    ledger,
    matrices,
    profiling,
    rules,
    scoring,
    splitting,
    stages,
    training,
    uploads,
)
from spendsift.streaming import ingestion, monitoring
from spendsift.streaming import scoring as live_scoring

JOBS = (
    uploads.import_exports,
    uploads.read_finance_csv,
    uploads.read_bank_csv,
    uploads.validate_feed_files,
    uploads.strict_load_errors,
    cleaning.clean_finance_feed,
    cleaning.clean_bank_feed,
    cleaning.normalize_descriptions,
    cleaning.label_mapping_audit,
    cleaning.quarantine_invalid_rows,
    cleaning.cleaning_funnel,
    dataset.build_dataset,
    dataset.build_dataset_no_denoise,
    dataset.publish_csv_dataset,
    ledger.drop_duplicates,
    ledger.merge_into_ledger,
    ledger.export_sorted_ledger,
    ledger.denoise_labels,
    rules.denoise_stats,
    rules.rule_coverage_report,
    rules.rule_usage,
    rules.rule_priority_conflicts,
    rules.label_noise_report,
    rules.label_change_matrix,
    rules.uncovered_descriptions,
    profiling.exploratory_report,
    profiling.category_summary,
    profiling.amount_box_stats,
    profiling.top_descriptions,
    profiling.amount_quartiles_approx,
    profiling.frequent_descriptions_approx,
    profiling.distinct_descriptions_approx,
    splitting.stratified_split,
    splitting.stratified_folds,
    splitting.split_balance_check,
    features.prepare_features,
    features.calendar_features,
    features.encode_labels,
    features.term_vocabulary,
    features.tfidf_weights,
    features.vocabulary_coverage,
    features.one_hot_levels,
    features.scale_numeric,
    features.feature_names,
    features.transform_new_rows,
    balancing.class_weights,
    balancing.smote_plan,
    balancing.class_neighbors,
    balancing.class_neighbors_approx,
    balancing.smote_oversample,
    matrices.truncated_svd,
    matrices.svd_projection,
    matrices.gaussian_kernel_features,
    matrices.linear_svm_weights,
    matrices.mlp_early_stopping,
    training.train_random_forest,
    training.train_svm,
    training.train_mlp,
    training.fit_random_forest,
    training.fit_gaussian_svm,
    training.fit_mlp,
    training.tune_random_forest,
    training.tune_svm,
    training.tune_mlp,
    experiments.denoise_ablation,
    experiments.compare_models,
    experiments.out_of_fold_predictions,
    experiments.compare_balancing,
    diagnostics.tune_feature_settings,
    diagnostics.input_importance,
    scoring.score_bank_feed,
    stages.run_all_stages,
    evaluation.model_metrics,
    evaluation.classification_report,
    evaluation.confusion_matrix,
    evaluation.grid_search_selection,
    evaluation.ablation_deltas,
    evaluation.model_leaderboard,
    evaluation.class_scores_by_source,
    evaluation.paired_run_comparison,
    ingestion.stream_feed_files,
    ingestion.stream_clean_bank_feed,
    ingestion.stream_merge_feeds,
    monitoring.stream_category_summary,
    monitoring.stream_rule_coverage,
    monitoring.stream_feed_quality,
    live_scoring.stream_score_transactions,
    live_scoring.stream_model_metrics,
)
