"""DuckDB SQL equivalents of the hyperparameter search summaries."""

_TRIALS = """
WITH trials AS (
    SELECT DISTINCT *,
        CASE WHEN trial_state = 'COMPLETE' THEN list_avg(train_scores) END AS avg_train,
        CASE WHEN trial_state = 'COMPLETE' THEN list_avg(valid_scores) END AS avg_valid
    FROM search_trials)"""

FINAL_STUDY_MERGE = f"""{_TRIALS}
SELECT trial_id, study_name, trial_number, trial_state, avg_train, avg_valid,
    avg_train - avg_valid AS overfitting_gap
FROM trials WHERE trial_number <= 50"""

BEST_TRIAL_PER_STUDY = f"""{_TRIALS}
SELECT study_name, trial_id, trial_number, avg_valid, candidates, iterations, tree_depth,
    learning_rate, random_strength, bagging_temperature, border_count
FROM (SELECT *, count(*) OVER study AS candidates, max(avg_valid) OVER study AS highest
      FROM trials WHERE avg_valid IS NOT NULL WINDOW study AS (PARTITION BY study_name))
WHERE avg_valid >= highest - 1e-12
QUALIFY row_number() OVER (PARTITION BY study_name ORDER BY trial_number, trial_id) = 1"""
