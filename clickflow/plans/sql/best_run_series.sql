-- The distinct replicate AUC rows of each experiment's best run.
WITH means AS (
    SELECT run_id, max(value) AS roc_auc_mean FROM run_metrics WHERE key = 'roc_auc_mean' GROUP BY run_id
),
ranked AS (
    SELECT r.experiment, r.run_id, m.roc_auc_mean,
           row_number() OVER (PARTITION BY r.experiment ORDER BY m.roc_auc_mean DESC, r.started_at DESC, r.run_id DESC) AS k
    FROM model_runs r JOIN means m USING (run_id)
),
best AS (SELECT experiment, run_id, roc_auc_mean FROM ranked WHERE k = 1),
series AS (SELECT DISTINCT run_id, logged_at, value FROM run_metrics WHERE key = 'roc_auc')
SELECT b.experiment, s.run_id, s.logged_at, s.value FROM best b JOIN series s USING (run_id)
