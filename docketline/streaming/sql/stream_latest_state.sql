-- uses: staged_elements
WITH latest AS (
    SELECT * FROM staged_elements
    QUALIFY row_number() OVER (
        PARTITION BY case_ref, kind ORDER BY ts DESC NULLS LAST, estado DESC NULLS LAST, importe DESC NULLS LAST) = 1
)
SELECT case_ref, s.estado AS last_estado, s.ts AS last_estado_ts,
       a.importe AS last_importe, a.ts AS last_importe_ts, last_ingested
FROM (SELECT case_ref, max(ingestion_timestamp) AS last_ingested FROM case_staging GROUP BY ALL)
LEFT JOIN (SELECT * FROM latest WHERE kind = 'state') s USING (case_ref)
LEFT JOIN (SELECT * FROM latest WHERE kind = 'amount') a USING (case_ref)
