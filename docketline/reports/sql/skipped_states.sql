-- uses: arrivals, rules
WITH RECURSIVE chains AS (
    SELECT flow, from_state, to_state, 0::BIGINT AS skipped FROM rules WHERE to_state IS NOT NULL
    UNION
    SELECT c.flow, c.from_state, r.to_state, skipped + 1
    FROM chains c JOIN rules r ON r.flow = c.flow AND r.from_state = c.to_state
    WHERE r.to_state IS NOT NULL AND skipped < (SELECT count(*) FROM rules)
)
SELECT m.*, min(skipped) AS n_skipped
FROM (SELECT flow, from_state, to_state, count(*) AS moves FROM arrivals GROUP BY ALL) m
LEFT JOIN chains c ON c.flow = m.flow AND c.from_state IS NOT DISTINCT FROM m.from_state AND c.to_state = m.to_state
GROUP BY ALL
HAVING n_skipped IS DISTINCT FROM 0
