-- One row per message id, as a stream of the log emits it once.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS rn FROM messages)
WHERE rn = 1
