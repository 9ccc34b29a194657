-- One-line text of each status holding 'stream', keyed by id, with lang and author properties.
SELECT 'tweets-tagged' AS topic, CAST(id AS VARCHAR) AS key,
       encode(replace(text, chr(10), ' ')) AS value,
       MAP(['lang', 'screen_name'], [lang, "user".screen_name]) AS properties
FROM statuses
WHERE contains(text, 'stream')
