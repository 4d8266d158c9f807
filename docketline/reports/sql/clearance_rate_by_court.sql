-- uses: filings
WITH events AS (
    SELECT juzgado, filed_ts AS ts, true AS is_filing FROM filings
    UNION ALL
    SELECT juzgado, judged_ts, false FROM filings WHERE judged_ts IS NOT NULL
), months AS (
    SELECT juzgado, date_trunc('month', ts)::DATE AS report_month,
           count(*) FILTER (is_filing) AS n_filed, count(*) FILTER (NOT is_filing) AS n_judged
    FROM events
    GROUP BY ALL
)
SELECT m.*, n_judged / nullif(n_filed, 0) AS clearance_rate,
       (SELECT count(*) FROM filings f
        WHERE f.juzgado IS NOT DISTINCT FROM m.juzgado
          AND f.filed_ts < report_month + INTERVAL 1 MONTH
          AND coalesce(f.judged_ts >= report_month + INTERVAL 1 MONTH, true)) AS n_waiting
FROM months m
