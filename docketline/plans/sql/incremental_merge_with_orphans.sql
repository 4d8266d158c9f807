-- uses: staged_elements
WITH enlarged AS (
    SELECT *,
           row_number() OVER (ORDER BY case_ref, estado, cuantia) AS case_id,
           count(*) OVER (PARTITION BY case_ref) = 1 AND case_ref IN (SELECT case_ref FROM case_staging) AS is_matched
    FROM (SELECT * FROM case_master_prior
          UNION ALL
          SELECT * FROM case_master ANTI JOIN case_master_prior USING (case_ref))
), pooled AS (
    SELECT case_id, is_matched, 'amount' AS kind, NULL::VARCHAR AS estado, e.importe AS importe, e.ts AS ts
    FROM (SELECT case_id, is_matched, unnest(cuantia) AS e FROM enlarged)
    UNION ALL
    SELECT case_id, is_matched, 'state', e.estado, NULL, e.ts
    FROM (SELECT case_id, is_matched, unnest(estado) AS e FROM enlarged)
    UNION ALL
    SELECT case_id, is_matched, s.kind, s.estado, s.importe, s.ts
    FROM enlarged JOIN staged_elements s USING (case_ref) WHERE is_matched
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY case_id, kind) AS n
    FROM (SELECT DISTINCT * FROM pooled WHERE is_matched UNION ALL SELECT * FROM pooled WHERE NOT is_matched)
    QUALIFY row_number() OVER (
        PARTITION BY case_id, kind ORDER BY ts DESC NULLS LAST, estado DESC NULLS LAST, importe DESC NULLS LAST) = 1
)
SELECT case_ref, coalesce(s.n, 0) AS n_states, coalesce(a.n, 0) AS n_amounts,
       s.estado AS last_estado, s.ts AS last_estado_ts, a.importe AS last_importe
FROM enlarged
LEFT JOIN (SELECT * FROM latest WHERE kind = 'state') s USING (case_id)
LEFT JOIN (SELECT * FROM latest WHERE kind = 'amount') a USING (case_id)
