-- uses: steps
WITH months AS (
    SELECT flow, estado, date_trunc('month', ts)::DATE AS step_month,
           count(*) AS n_steps, count(DISTINCT case_id) AS n_cases
    FROM steps
    GROUP BY ALL
)
SELECT m.*, (sum(m.n_steps) OVER (PARTITION BY m.flow, m.estado ORDER BY m.step_month))::BIGINT AS cumulative_steps,
       m.n_steps - coalesce(p.n_steps, 0) AS change_from_previous
FROM months m
LEFT JOIN months p ON p.flow = m.flow AND p.estado = m.estado AND p.step_month + INTERVAL 1 MONTH = m.step_month
