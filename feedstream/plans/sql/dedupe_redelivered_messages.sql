-- One row per message id; copies of a message id are identical.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS rn FROM messages)
WHERE rn = 1
