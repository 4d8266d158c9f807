-- uses: steps, arrivals, rules
WITH observed AS (
    SELECT flow, from_state, to_state, count(*) AS n
    FROM (SELECT flow, from_state, to_state FROM arrivals
          UNION ALL
          SELECT flow, estado, NULL FROM steps WHERE step_no = n_steps)
    GROUP BY ALL
), paired AS (
    SELECT coalesce(o.flow, r.flow) AS flow, coalesce(o.from_state, r.from_state) AS from_state,
           coalesce(o.to_state, r.to_state) AS to_state, coalesce(n, 0) AS moves, prob
    FROM observed o
    FULL JOIN rules r ON r.flow = o.flow
        AND r.from_state IS NOT DISTINCT FROM o.from_state AND r.to_state IS NOT DISTINCT FROM o.to_state
)
SELECT flow, from_state, to_state, moves,
       moves / nullif(sum(moves) OVER (PARTITION BY flow, from_state), 0) AS observed_share, prob AS configured_prob
FROM paired
