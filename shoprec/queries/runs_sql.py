"""DuckDB reference queries for `runs`."""

# Detect NaN via a string cast: DuckDB evaluates `isnan` from Parquet statistics, which omit NaN.
_NAN_TO_NULL_EXPR = "if(metric_value::VARCHAR LIKE '%nan', NULL, metric_value)"

_FINAL_METRICS_CTE = f"""
finals AS (
    SELECT run_id, metric, step, {_NAN_TO_NULL_EXPR} AS value,
           count(*) OVER (PARTITION BY run_id, metric) AS n_points
    FROM (SELECT DISTINCT * FROM run_metrics)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric
                               ORDER BY step DESC, logged_ms DESC, metric_value DESC) = 1),
runs AS (
    SELECT *, map_from_entries(params) AS settings
    FROM model_runs
    LEFT JOIN (SELECT run_id, max(value) FILTER (metric = 'rmse') AS final_rmse,
                      max(value) FILTER (metric = 'mae') AS final_mae,
                      max(value) FILTER (metric = 'val_rmse') AS final_val_rmse,
                      max(value) FILTER (metric = 'val_mae') AS final_val_mae
               FROM finals GROUP BY run_id) USING (run_id)),
best_als AS (
    SELECT run_id, final_rmse FROM runs WHERE experiment = 'als' AND final_rmse IS NOT NULL
    ORDER BY final_rmse, started_ms DESC, run_id LIMIT 1),
best_neural AS (
    SELECT run_id, final_val_rmse FROM runs
    WHERE experiment = 'neural' AND final_val_rmse IS NOT NULL
    ORDER BY final_val_rmse, started_ms DESC, run_id LIMIT 1)"""

LOG_SUMMARY = f"""
WITH {_FINAL_METRICS_CTE}
SELECT run_id, metric, experiment, len(params)::INT AS n_params, coalesce(n_points, 0) AS n_points,
       step AS last_step, value AS last_value
FROM model_runs LEFT JOIN finals USING (run_id)"""

ALS_LEADERBOARD = f"""
WITH {_FINAL_METRICS_CTE}
SELECT run_id,
       row_number() OVER (ORDER BY final_rmse NULLS LAST, started_ms DESC, run_id) AS position,
       coalesce(run_name, run_id[:8]) AS run_label,
       coalesce(round_even(final_rmse, 4), 0) AS rmse, coalesce(round_even(final_mae, 4), 0) AS mae,
       coalesce(settings['rank'], '?') AS rank_param,
       coalesce(settings['regParam'], '?') AS reg_param
FROM runs WHERE experiment = 'als'"""

NETWORK_LEADERBOARD = f"""
WITH {_FINAL_METRICS_CTE}
SELECT run_id,
       row_number() OVER (ORDER BY final_val_rmse NULLS LAST, started_ms DESC, run_id) AS position,
       coalesce(run_name, run_id[:8]) AS run_label,
       coalesce(round_even(final_val_rmse, 4), 0) AS val_rmse,
       coalesce(round_even(final_val_mae, 4), 0) AS val_mae,
       coalesce(settings['embedding_dim'], '?') AS embedding_dim,
       coalesce(settings['epochs'], '?') AS epochs
FROM runs WHERE experiment = 'neural'"""

BEST_HYPERPARAMETERS = f"""
WITH {_FINAL_METRICS_CTE},
placed AS (
    SELECT settings['rank'] AS rank_param, settings['regParam'] AS reg_param, run_id, final_rmse,
           row_number() OVER (ORDER BY final_rmse, started_ms, run_id) AS place
    FROM runs
    WHERE experiment = 'als' AND final_rmse IS NOT NULL
          AND settings['rank'] IS NOT NULL AND settings['regParam'] IS NOT NULL)
SELECT rank_param, reg_param, count(*) AS n_runs, arg_min(run_id, place) AS best_run_id,
       min(final_rmse) AS best_rmse, min(place) = 1 AS is_winner
FROM placed GROUP BY rank_param, reg_param"""

LEARNING_CURVE = f"""
WITH {_FINAL_METRICS_CTE}
SELECT run_id, step, max(value) FILTER (metric = 'train_rmse') AS train_rmse,
       max(value) FILTER (metric = 'val_rmse') AS val_rmse
FROM (SELECT run_id, step, metric, {_NAN_TO_NULL_EXPR} AS value
      FROM run_metrics JOIN best_neural USING (run_id)
      WHERE metric IN ('train_rmse', 'val_rmse')
      QUALIFY row_number() OVER (PARTITION BY step, metric
                                 ORDER BY logged_ms DESC, metric_value DESC) = 1)
GROUP BY run_id, step"""

MODEL_COMPARISON = f"""
WITH {_FINAL_METRICS_CTE}
SELECT *, CASE WHEN als_rmse = 0 THEN NULL WHEN neural_rmse < als_rmse THEN 'neural'
               WHEN neural_rmse >= als_rmse THEN 'als' END AS winner,
       100 * (als_rmse - neural_rmse) / nullif(als_rmse, 0) AS improvement_pct
FROM (SELECT (SELECT run_id FROM best_als) AS als_run_id,
             (SELECT final_rmse FROM best_als) AS als_rmse,
             (SELECT run_id FROM best_neural) AS neural_run_id,
             (SELECT final_val_rmse FROM best_neural) AS neural_rmse)"""
