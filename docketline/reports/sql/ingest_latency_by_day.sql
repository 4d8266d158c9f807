-- uses: staged_elements
SELECT ingestion_timestamp::DATE AS ingestion_date, count(*) AS n_elements,
       count(*) FILTER (latency < 0) AS n_negative, count(*) FILTER (latency > 60) AS n_over_minute,
       count(*) FILTER (latency > 10800) AS n_over_cycle, avg(latency) AS mean_seconds, max(latency) AS max_seconds
FROM (SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(ts)) / 1e6 AS latency FROM staged_elements)
WHERE ts IS NOT NULL
GROUP BY ALL
