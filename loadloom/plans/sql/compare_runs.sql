SELECT run_id, experiment_name, zone_id, row_number() OVER ranking::INT AS run_rank, run_rank = 1 AS is_best,
       mae, if(isnan(mape), NULL, mape) AS mape, mae - first(mae) OVER ranking AS mae_over_best,
       params.max_depth AS max_depth, if(isnan(params.learning_rate), NULL, params.learning_rate) AS learning_rate,
       params.n_estimators AS n_estimators, if(isnan(params.subsample), NULL, params.subsample) AS subsample
FROM model_runs
WHERE run_status = 'FINISHED' AND NOT isnan(mae)
WINDOW ranking AS (PARTITION BY experiment_name, zone_id ORDER BY mae, run_id)
