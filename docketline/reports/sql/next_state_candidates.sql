-- uses: standing, rules
SELECT case_ref, s.flow, last_estado, to_state AS next_state, coalesce(prob, 1) AS prob
FROM standing s LEFT JOIN rules r ON r.flow = s.flow AND r.from_state IS NOT DISTINCT FROM s.last_estado
