-- Every non-null status text, unchanged, as unkeyed UTF-8 bytes on 'tweets-raw'.
SELECT 'tweets-raw' AS topic, NULL::VARCHAR AS key, encode(text) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM statuses
WHERE text IS NOT NULL
