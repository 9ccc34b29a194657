-- One row per property entry of each message.
SELECT message_id, topic, unnest(map_keys(properties)) AS prop_key,
       unnest(map_values(properties)) AS prop_value
FROM messages
WHERE properties IS NOT NULL
