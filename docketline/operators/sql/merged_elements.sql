-- uses: matched_cases, master_elements, staged_elements
-- The master's elements after a merge of all staging.
SELECT case_id, kind, pos, estado, importe, ts FROM master_elements ANTI JOIN matched_cases USING (case_id)
UNION ALL
SELECT case_id, kind,
       row_number() OVER (PARTITION BY case_id, kind ORDER BY ts NULLS FIRST, estado NULLS FIRST, importe NULLS FIRST),
       estado, importe, ts
FROM (SELECT case_id, kind, estado, importe, ts FROM master_elements SEMI JOIN matched_cases USING (case_id)
      UNION
      SELECT case_id, kind, estado, importe, ts FROM staged_elements JOIN matched_cases USING (case_ref))
