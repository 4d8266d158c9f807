-- uses: standing, steps, arrivals
SELECT count(*) AS n_cases, count(*) FILTER (is_pending) AS n_pending, (SELECT count(*) FROM steps) AS n_steps,
       (SELECT count(*) FROM steps) / nullif(count(*), 0) AS steps_per_case,
       coalesce(sum(importe), 0) AS total_current_amount,
       (SELECT avg(gap) / 86400e6 FROM arrivals) AS mean_gap_days
FROM standing
