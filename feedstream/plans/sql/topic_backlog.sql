-- Every configured subscription's stored, delivered and unread messages.
WITH log AS (SELECT DISTINCT topic, message_id FROM messages),
     subs AS (
       SELECT subscription, topic, topic || '-subscription' AS reader,
              CASE WHEN mode IS NULL THEN 'exclusive'
                   WHEN lower(mode) IN ('exclusive', 'failover', 'shared') THEN lower(mode) END AS mode_used
       FROM subscriptions),
     counts AS (
       SELECT s.*, (SELECT count(*) FROM log m WHERE m.topic = s.topic) AS stored,
              (SELECT count(*) FROM log m WHERE m.topic = s.topic
                 AND m.message_id IN (SELECT d.message_id FROM deliveries d WHERE d.subscription = s.subscription)) AS delivered
       FROM subs s)
SELECT subscription, topic, reader, mode_used, mode_used IS NOT NULL AS accepted, stored, delivered, stored - delivered AS backlog
FROM counts
