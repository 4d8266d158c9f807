WITH marked AS (
    SELECT *, coalesce(ingestion_timestamp > INTERVAL 10 MINUTE
                  + lag(ingestion_timestamp) OVER (PARTITION BY case_ref ORDER BY ingestion_timestamp), false) AS is_new
    FROM case_staging
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY case_ref ORDER BY ingestion_timestamp) AS burst FROM marked
)
SELECT case_ref, min(ingestion_timestamp) AS burst_start, max(ingestion_timestamp) AS burst_end,
       count(*) AS n_rows, sum(len(cuantia) + len(estado))::BIGINT AS n_elements
FROM numbered
GROUP BY case_ref, burst
HAVING n_rows >= 10
