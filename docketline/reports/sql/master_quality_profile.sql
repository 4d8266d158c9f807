-- uses: cases, master_elements, rules
WITH failures AS (
    SELECT 'shared_ref' AS check_name, case_id FROM cases WHERE NOT is_alone
    UNION SELECT 'unknown_procedure', case_id FROM cases
          WHERE coalesce(procedimiento, '') NOT IN ('Verbal', 'Ordinario')
    UNION SELECT 'no_court', case_id FROM cases WHERE juzgado IS NULL OR juzgado = ''
    UNION SELECT 'no_states', case_id FROM cases WHERE len(estado) = 0
    UNION SELECT 'no_amounts', case_id FROM cases WHERE len(cuantia) = 0
    UNION SELECT 'null_field', case_id FROM master_elements WHERE ts IS NULL OR (estado IS NULL AND importe IS NULL)
    UNION SELECT 'repeated_element', case_id FROM master_elements
          GROUP BY case_id, kind, estado, importe, ts HAVING count(*) > 1
    UNION SELECT 'out_of_order', case_id FROM master_elements
          QUALIFY ts < max(ts) OVER (PARTITION BY case_id, kind ORDER BY pos)
    UNION SELECT 'unknown_state', case_id FROM master_elements
          WHERE estado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rules WHERE estado IN (from_state, to_state))
)
SELECT check_name, count(case_id) AS failing_rows, (SELECT count(*) FROM cases) AS total_rows
FROM (SELECT unnest(['shared_ref', 'unknown_procedure', 'no_court', 'no_states', 'no_amounts',
                     'null_field', 'repeated_element', 'out_of_order', 'unknown_state']) AS check_name)
LEFT JOIN failures USING (check_name)
GROUP BY check_name
