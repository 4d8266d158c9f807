WITH moments AS (
    SELECT started_at AS moment, outcome, NULL AS case_ref FROM merge_runs
    UNION ALL SELECT ingestion_timestamp, NULL, case_ref FROM case_staging
), stretches AS (
    SELECT started_at AS last_success, lead(started_at) OVER (ORDER BY started_at NULLS FIRST) AS recovered_at
    FROM (SELECT started_at FROM merge_runs WHERE outcome = 'succeeded' UNION SELECT NULL)
)
SELECT last_success, recovered_at,
       (epoch_us(max(moment)) - epoch_us(coalesce(last_success, min(moment)))) / 3600e6 AS hours,
       count(*) FILTER (outcome <> 'succeeded') AS failed_runs,
       count(case_ref) AS delayed_rows, count(DISTINCT case_ref) AS delayed_cases
FROM stretches
JOIN moments ON moment > coalesce(last_success, '-infinity') AND moment <= coalesce(recovered_at, 'infinity')
GROUP BY last_success, recovered_at
HAVING hours > 7.5
