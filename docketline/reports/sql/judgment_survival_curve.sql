-- uses: filings
WITH outcomes AS (
    SELECT flow, (epoch_us(least(judged_ts, TIMESTAMP '2025-03-01')) - epoch_us(filed_ts)) // 86400000000 AS n_days,
           count(*) AS n, count(*) FILTER (judged_ts <= TIMESTAMP '2025-03-01') AS n_judged
    FROM filings
    WHERE filed_ts <= TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT flow, n_days, at_risk, n_judged, n - n_judged AS n_censored,
       product(1 - n_judged / at_risk) OVER (PARTITION BY flow ORDER BY n_days) AS still_waiting
FROM (SELECT *, (sum(n) OVER (PARTITION BY flow ORDER BY n_days DESC))::BIGINT AS at_risk FROM outcomes)
