WITH readers AS (
  SELECT subscription, topic FROM subscriptions WHERE mode IS NULL OR lower(mode) IN ('exclusive', 'failover', 'shared')
)
SELECT DISTINCT ON (message_id) message_id, topic, key, value, properties, publish_time
FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM readers r WHERE r.topic = m.topic)
   OR EXISTS (
     SELECT 1 FROM readers r
     WHERE r.topic = m.topic
       AND NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.subscription = r.subscription AND d.message_id = m.message_id)
   )
