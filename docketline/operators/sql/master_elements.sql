-- uses: cases
SELECT case_id, case_ref, 'amount' AS kind, pos, NULL::VARCHAR AS estado, e.importe AS importe, e.ts AS ts
FROM (SELECT case_id, case_ref, unnest(cuantia) AS e, generate_subscripts(cuantia, 1) AS pos FROM cases)
UNION ALL
SELECT case_id, case_ref, 'state', pos, e.estado, NULL, e.ts
FROM (SELECT case_id, case_ref, unnest(estado) AS e, generate_subscripts(estado, 1) AS pos FROM cases)
