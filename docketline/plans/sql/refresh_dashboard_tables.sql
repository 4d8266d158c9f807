-- uses: cases, merged_elements
WITH merged_steps AS (
    SELECT DISTINCT case_id, procedimiento, m.estado, ts
    FROM merged_elements m JOIN cases USING (case_id)
    WHERE m.estado IS NOT NULL AND ts IS NOT NULL
)
SELECT 'procedure' AS panel, procedimiento AS label, NULL::VARCHAR AS estado, count(*) AS n FROM cases GROUP BY 2
UNION ALL SELECT 'court', juzgado, NULL, count(*) FROM cases GROUP BY 2
UNION ALL SELECT 'state', procedimiento, estado, count(*) FROM merged_steps GROUP BY 2, 3
UNION ALL SELECT 'month', strftime(ts, '%Y-%m'), estado, count(*) FROM merged_steps GROUP BY 2, 3
