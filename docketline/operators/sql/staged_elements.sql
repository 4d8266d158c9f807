SELECT case_ref, ingestion_timestamp, 'amount' AS kind, NULL::VARCHAR AS estado, e.importe AS importe, e.ts AS ts
FROM (SELECT case_ref, ingestion_timestamp, unnest(cuantia) AS e FROM case_staging)
UNION ALL
SELECT case_ref, ingestion_timestamp, 'state', e.estado, NULL, e.ts
FROM (SELECT case_ref, ingestion_timestamp, unnest(estado) AS e FROM case_staging)
