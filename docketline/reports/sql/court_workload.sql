-- uses: standing
SELECT juzgado, count(*) AS n_cases, count(*) FILTER (is_pending) AS n_pending, sum(n_steps)::BIGINT AS n_steps,
       count(*) / (SELECT count(*) FROM case_master) AS share,
       rank() OVER (ORDER BY count(*) FILTER (is_pending) DESC) AS workload_rank
FROM standing
GROUP BY juzgado
