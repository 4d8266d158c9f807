-- uses: steps
SELECT case_ref, procedimiento, step_no, estado, ts, lead(ts) OVER in_order AS valid_to,
       (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) / 86400e6 AS days_since_previous,
       (epoch_us(ts) - epoch_us(min(ts) OVER in_order)) / 86400e6 AS days_since_first
FROM steps
WINDOW in_order AS (PARTITION BY case_id ORDER BY step_no)
