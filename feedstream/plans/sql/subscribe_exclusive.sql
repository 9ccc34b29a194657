-- Everything an exclusive reader of 'tweets' delivers: each row of the topic once.
SELECT message_id, topic, key, value, properties, publish_time FROM messages WHERE topic = 'tweets'
