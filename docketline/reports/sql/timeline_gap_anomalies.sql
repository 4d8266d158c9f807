-- uses: arrivals
WITH quartiles AS (
    SELECT flow, from_state, to_state, gaps[(len(gaps) + 3) // 4] AS q1, gaps[(3 * len(gaps) + 3) // 4] AS q3
    FROM (SELECT flow, from_state, to_state, list(gap ORDER BY gap) AS gaps
          FROM arrivals WHERE step_no > 1 GROUP BY ALL)
    WHERE len(gaps) >= 20
)
SELECT case_ref, flow, from_state, to_state, to_ts,
       gap / 86400e6 AS gap_days, (q3 + 3 * (q3 - q1)) / 86400e6 AS limit_days
FROM arrivals JOIN quartiles USING (flow, from_state, to_state)
WHERE gap > q3 + 3 * (q3 - q1)
