"""Registry of the batch jobs, reports and streaming jobs exposed by the CLI."""

from areascore.plans import (
    completion,
    disclosure,
    end_to_end,
    exchange,
    experiments,
    grids,
    layers,
    maintenance,
    preparation,
    publishing,
    refitting,
    studies,
    training,
)
from areascore.reports import (
    areas,
    calibration,
    evaluation,
    geography,
    neighbourhoods,
    quality,
    samples,
)
from areascore.streaming import properties, summaries

# Jobs write their own tables to the output directory.
JOBS = (
    end_to_end.run_end_to_end,
    preparation.validate_property_records,
    preparation.profile_and_clean_properties,
    preparation.enrich_properties,
    preparation.assemble_wide_table,
    preparation.prepare_training_splits,
    training.search_hyperparameters,
    training.adaptive_parameter_search,
    training.fit_best_model,
    refitting.fit_from_bundle,
    training.calibrate_model,
    experiments.boosting_early_stopping,
    completion.complete_conditions,
    completion.complete_with_saved_model,
    completion.complete_delivery,
    layers.import_layer,
    grids.build_hex_grid,
    grids.build_h3_grid,
    publishing.score_hex_cells,
    publishing.score_census_tracts,
    publishing.score_zip_areas,
    publishing.score_completed_areas,
    publishing.score_completed_tables,
    publishing.geojson_score_export,
    disclosure.disclosure_audit,
    maintenance.merge_property_updates,
    maintenance.incremental_cell_rescore,
    maintenance.enrich_block_groups_in_portions,
    studies.final_study_merge,
    studies.best_trial_per_study,
    exchange.labelled_csv_round_trip,
)

# Reports return a DataFrame, which the CLI writes if an output directory is given.
REPORTS = (
    quality.numeric_profile,
    quality.category_frequencies,
    quality.range_rule_audit,
    quality.county_label_coverage,
    quality.approx_numeric_quantiles,
    quality.approx_distinct_locations,
    quality.model_features,
    quality.feature_catalog,
    quality.data_reduction_summary,
    quality.unlabelled_feature_shift,
    samples.exact_fraction_sample,
    samples.stratified_split,
    samples.stratified_folds,
    samples.balanced_class_weights,
    geography.web_mercator_points,
    geography.reproject_to_layer_system,
    geography.hex_within_join,
    geography.hex_cell_assignment,
    geography.hex_cell_boundaries,
    geography.polygon_layer_audit,
    geography.spatial_match_audit,
    geography.nearest_tract_fallback,
    geography.tract_vintage_crosswalk,
    evaluation.accuracy_summary,
    evaluation.confusion_matrix,
    evaluation.classification_report,
    evaluation.class_ranking_quality,
    evaluation.precision_recall_curves,
    evaluation.reliability_bins,
    evaluation.accuracy_by_urbanicity,
    evaluation.prediction_backtest,
    calibration.best_f1_thresholds,
    calibration.approx_f1_thresholds,
    calibration.threshold_predictions,
    calibration.isotonic_calibration_curves,
    calibration.calibrated_probabilities,
    calibration.calibration_effect,
    calibration.complete_from_scores,
    calibration.unlabelled_class_shares,
    experiments.cross_validated_predictions,
    experiments.county_holdout_validation,
    experiments.census_feature_ablation,
    experiments.feature_importance,
    experiments.saved_model_stopping_curve,
    completion.explain_completed_conditions,
    areas.h3_cell_scores,
    areas.multi_resolution_scores,
    areas.score_rollup,
    areas.completion_effect_by_cell,
    areas.expected_cell_scores,
    areas.scores_by_urbanicity_and_poverty,
    areas.worst_tracts_per_state,
    areas.score_census_correlations,
    areas.bootstrap_tract_intervals,
    neighbourhoods.neighbour_smoothed_scores,
    neighbourhoods.poor_condition_regions,
    neighbourhoods.fill_empty_cells,
)

STREAMS = {
    "stream_clean_and_enrich": properties.EnrichedUpdates,
    "stream_complete_conditions": properties.CompletedConditions,
    "stream_cell_scores": summaries.CellScores,
    "stream_current_county_scores": summaries.CountyScores,
    "stream_daily_quality": summaries.DailyQuality,
}
