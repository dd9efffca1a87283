-- Per run: distinct replicate rows, whether a mean was logged, repeated rows, completeness.
WITH copies AS (
    SELECT run_id, key, value, logged_at, step, count(*) AS c FROM run_metrics GROUP BY ALL
),
per_run AS (
    SELECT run_id, sum(CASE WHEN key = 'roc_auc' THEN 1 ELSE 0 END) AS n, bool_or(key = 'roc_auc_mean') AS has_mean,
           sum(c - 1) AS repeated
    FROM copies GROUP BY run_id
)
SELECT r.run_id, r.experiment, r.status, CAST(coalesce(p.n, 0) AS BIGINT) AS n_roc_auc,
       coalesce(p.has_mean, false) AS has_mean, CAST(coalesce(p.repeated, 0) AS BIGINT) AS repeated_rows,
       (r.status = 'FINISHED' AND coalesce(p.n, 0) = 100 AND coalesce(p.has_mean, false)) AS complete
FROM model_runs r LEFT JOIN per_run p USING (run_id)
