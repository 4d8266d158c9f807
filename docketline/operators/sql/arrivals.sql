-- uses: steps
-- Each step with the one it follows; that is null for a first step.
SELECT case_id, case_ref, flow, step_no,
       lag(estado) OVER in_order AS from_state, lag(ts) OVER in_order AS from_ts, estado AS to_state, ts AS to_ts,
       epoch_us(ts) - epoch_us(lag(ts) OVER in_order) AS gap
FROM steps
WINDOW in_order AS (PARTITION BY case_id ORDER BY step_no)
