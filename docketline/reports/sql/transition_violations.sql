-- uses: arrivals, rules
SELECT case_ref, flow, step_no, from_state, from_ts, to_state, to_ts
FROM arrivals ANTI JOIN rules USING (flow, from_state, to_state)
WHERE step_no > 1
