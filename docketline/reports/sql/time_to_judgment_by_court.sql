-- uses: filings
SELECT juzgado, flow, n_filed, n_judged, list_avg(waits) AS mean_days,
       waits[(n_judged + 1) // 2] AS median_days, waits[(9 * n_judged + 9) // 10] AS p90_days
FROM (SELECT juzgado, flow, count(*) AS n_filed, count(judged_ts) AS n_judged,
             list_sort(list((epoch_us(judged_ts) - epoch_us(filed_ts)) / 86400e6), 'ASC', 'NULLS LAST') AS waits
      FROM filings GROUP BY ALL)
