-- Whether each run's experiment had no run, of any status, started strictly before it.
SELECT r.run_id,
       NOT EXISTS (SELECT 1 FROM model_runs e WHERE e.experiment = r.experiment AND e.started_at < r.started_at) AS is_first
FROM model_runs r
