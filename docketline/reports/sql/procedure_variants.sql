-- uses: cases, steps
WITH routes AS (
    SELECT case_id, string_agg(estado, ' > ' ORDER BY step_no) AS names,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6 AS days
    FROM steps
    GROUP BY case_id
)
SELECT flow, coalesce(names, '') AS route, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY flow) AS share, avg(days) AS mean_days
FROM cases LEFT JOIN routes USING (case_id)
GROUP BY flow, route
