-- uses: standing, rules
WITH RECURSIVE walk AS (
    SELECT juzgado, flow, 0::BIGINT AS steps_ahead, last_estado AS estado, 1::DOUBLE AS weight FROM standing
    UNION ALL
    SELECT juzgado, w.flow, steps_ahead + 1, to_state, weight * prob
    FROM walk w JOIN rules r ON r.flow = w.flow AND r.from_state IS NOT DISTINCT FROM w.estado
    WHERE to_state IS NOT NULL AND steps_ahead < 8
)
SELECT juzgado, steps_ahead, estado, sum(weight) AS expected_cases
FROM walk
WHERE steps_ahead > 0
GROUP BY ALL
HAVING expected_cases > 0
