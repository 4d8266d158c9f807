-- uses: staged_elements
SELECT case_ref, kind, estado, importe, ts, count(*) AS copies,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM staged_elements
GROUP BY ALL
