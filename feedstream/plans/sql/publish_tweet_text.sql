-- Unkeyed messages on 'tweets': the one-line UTF-8 text of each status holding 'stream'.
SELECT 'tweets' AS topic, NULL::VARCHAR AS key, encode(replace(text, chr(10), ' ')) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM statuses
WHERE contains(text, 'stream')
