-- uses: cases, steps, rules
SELECT flow, estado, count(DISTINCT case_id) AS n_reached, count(*) FILTER (step_no = n_steps) AS n_current,
       count(DISTINCT case_id) / any_value(flow_cases) AS share_reached
FROM (SELECT DISTINCT flow, to_state AS estado FROM rules WHERE to_state IS NOT NULL)
LEFT JOIN steps USING (flow, estado)
LEFT JOIN (SELECT flow, count(*) AS flow_cases FROM cases GROUP BY ALL) USING (flow)
GROUP BY ALL
