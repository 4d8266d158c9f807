SELECT publish_time::DATE AS publish_date, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       deliveries - messages AS redeliveries, max(copies) AS max_deliveries, count(*) FILTER (turn > 1) AS republished
FROM (SELECT publish_time, count(*) AS copies,
             row_number() OVER (PARTITION BY payload ORDER BY publish_time, message_id) AS turn
      FROM case_messages GROUP BY message_id, publish_time, payload)
GROUP BY publish_date
