-- uses: staged_elements
SELECT case_ref, estado, ts, min(ingestion_timestamp) AS first_ingested
FROM staged_elements
WHERE estado IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
