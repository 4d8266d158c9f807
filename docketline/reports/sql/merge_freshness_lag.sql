SELECT ingestion_timestamp::DATE AS ingestion_date, count(*) AS staged_rows, count(*) - count(wait) AS still_waiting,
       count(*) FILTER (wait > 180) AS over_cycle, avg(wait) AS mean_wait_minutes, max(wait) AS max_wait_minutes
FROM (SELECT ingestion_timestamp, (epoch_us(started_at) - epoch_us(ingestion_timestamp)) / 60e6 AS wait
      FROM case_staging
      ASOF LEFT JOIN (SELECT * FROM merge_runs WHERE outcome = 'succeeded') ON ingestion_timestamp <= started_at)
GROUP BY ALL
