-- uses: cases, steps, staged_steps, rules
WITH known AS (
    SELECT case_ref, estado, ts FROM steps UNION SELECT case_ref, estado, ts FROM staged_steps
), moved AS (
    SELECT case_ref, ts AS to_ts, k.estado AS to_state,
           lag(k.estado) OVER (PARTITION BY case_ref ORDER BY ts, k.estado) AS from_state, flow
    FROM known k JOIN cases USING (case_ref)
    WHERE is_alone
)
SELECT m.* FROM moved m
ANTI JOIN steps s ON s.case_ref = m.case_ref AND s.estado = m.to_state AND s.ts = m.to_ts
ANTI JOIN rules r ON r.flow = m.flow AND r.from_state IS NOT DISTINCT FROM m.from_state AND r.to_state = m.to_state
