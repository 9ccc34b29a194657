-- Each configured subscription with its reader name and the mode it selects, if any.
SELECT subscription, topic, topic || '-subscription' AS reader,
       CASE WHEN mode IS NULL THEN 'exclusive'
            WHEN lower(mode) IN ('exclusive', 'failover', 'shared') THEN lower(mode) END AS mode_used,
       (mode IS NULL OR lower(mode) IN ('exclusive', 'failover', 'shared')) AS accepted
FROM subscriptions
