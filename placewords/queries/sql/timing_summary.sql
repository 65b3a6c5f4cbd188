SELECT sweep_id, setting, count(*) AS n_runs,
    avg(elapsed_s) AS mean_s, min(elapsed_s) AS min_s, max(elapsed_s) AS max_s,
    ln(if(mean_s > 0, mean_s, NULL) / 60) AS log_mean,
    ln(if(min_s > 0, min_s, NULL) / 60) AS log_min,
    ln(if(max_s > 0, max_s, NULL) / 60) AS log_max,
    abs(log_mean - log_min) AS low_delta, abs(log_max - log_mean) AS high_delta
FROM run_timings WHERE setting IS NOT NULL AND isfinite(elapsed_s)
GROUP BY sweep_id, setting
