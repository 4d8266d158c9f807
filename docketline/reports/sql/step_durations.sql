-- uses: arrivals
SELECT flow, from_state, to_state, len(gaps) AS n_gaps, list_avg(gaps) AS mean_days,
       gaps[(len(gaps) + 1) // 2] AS median_days, gaps[(9 * len(gaps) + 9) // 10] AS p90_days, gaps[-1] AS max_days
FROM (SELECT flow, from_state, to_state, list(gap / 86400e6 ORDER BY gap) AS gaps
      FROM arrivals WHERE step_no > 1 GROUP BY ALL)
