SELECT publish_time::DATE AS publish_date, message_id, publish_time, content_type,
       octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM case_messages
