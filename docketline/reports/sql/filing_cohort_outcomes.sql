-- uses: filings
SELECT flow, date_trunc('month', filed_ts)::DATE AS cohort_month, months_after, count(*) AS cohort_cases,
       count(*) FILTER (date_diff('month', filed_ts, judged_ts) <= months_after) AS n_judged,
       n_judged / cohort_cases AS share_judged
FROM (SELECT *, unnest(generate_series(0, date_diff('month', filed_ts, DATE '2025-02-01'))) AS months_after
      FROM filings)
GROUP BY flow, cohort_month, months_after
