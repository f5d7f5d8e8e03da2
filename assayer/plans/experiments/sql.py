"""Independent DuckDB SQL reference implementations of the trial summaries, used in tests."""


def _entries(column: str) -> str:
    return f"""(
    SELECT study, feature_set, learner, unnest({column}, recursive := true)
    FROM (SELECT DISTINCT ON (run_id) * FROM run_records))
WHERE name IS NOT NULL AND isfinite(value)"""


TRIAL_METRIC_MEDIANS_SQL = f"""
SELECT study, feature_set, learner, name AS metric, count(*) AS n_values,
    median(value) AS median_value
FROM {_entries("metrics")} GROUP BY ALL
"""

FEATURE_IMPORTANCE_RANKING_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY study, feature_set, learner
    ORDER BY median_importance DESC, feature DESC))::INT AS position
FROM (
    SELECT study, feature_set, learner, name AS feature, count(*) AS n_values,
        avg(value) AS mean_importance, round(median(value), 4) AS median_importance
    FROM {_entries("importances")} GROUP BY ALL)
"""
