-- uses: staged_elements
SELECT case_ref, kind,
       row_number() OVER (
           PARTITION BY case_ref, kind ORDER BY ts NULLS FIRST, estado NULLS FIRST, importe NULLS FIRST) AS pos,
       estado, importe, ts,
       pos = count(*) OVER (PARTITION BY case_ref, kind) AS is_latest
FROM (SELECT DISTINCT case_ref, kind, estado, importe, ts
      FROM staged_elements WHERE ingestion_timestamp <= TIMESTAMP '2025-01-01')
