SELECT message_id, topic, row_number() OVER (PARTITION BY topic ORDER BY publish_time, message_id) AS position, publish_time
FROM (SELECT DISTINCT message_id, topic, publish_time FROM messages)
