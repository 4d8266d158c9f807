-- uses: staged_steps
SELECT step_month, estado,
       count(*) FILTER (first_ingested < step_month + INTERVAL 1 MONTH) AS known_at_close,
       count(*) FILTER (first_ingested < step_month + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS known_after_week,
       count(*) AS known_now, (known_now - known_at_close) / known_now AS late_share
FROM (SELECT *, date_trunc('month', ts)::DATE AS step_month FROM staged_steps)
GROUP BY step_month, estado
