-- uses: staged_steps
WITH silences AS (
    SELECT case_ref, silent_since, lead(silent_since) OVER (PARTITION BY case_ref ORDER BY silent_since) AS woke_at
    FROM (SELECT DISTINCT case_ref, ingestion_timestamp AS silent_since FROM case_staging)
)
SELECT q.case_ref, silent_since, woke_at, first(s.estado ORDER BY s.ts DESC, s.estado DESC) AS last_estado
FROM silences q
LEFT JOIN staged_steps s ON s.case_ref = q.case_ref AND s.first_ingested <= q.silent_since
WHERE coalesce(woke_at, (SELECT max(ingestion_timestamp) FROM case_staging)) > silent_since + INTERVAL 30 DAY
GROUP BY ALL
HAVING last_estado IS NULL OR last_estado NOT IN ('Sentencia', 'Sentencia definitiva')
