-- Both published records of each status holding 'stream', read back into typed columns.
WITH matches AS (SELECT * FROM statuses WHERE contains(text, 'stream'))
SELECT 'tweets' AS topic, CAST(id AS VARCHAR) AS key, id AS "Id",
       replace(text, chr(10), ' ') AS text, "user".screen_name AS "userScreenName",
       created_at AS "tweetDate", NULL::INTEGER AS "favCount", NULL::INTEGER AS "retweetCount",
       NULL::VARCHAR AS "tweetLang", NULL::VARCHAR AS country
FROM matches
UNION ALL
SELECT 'tweets-info', CAST(id AS VARCHAR), id, NULL, NULL, NULL,
       favorite_count, retweet_count, lang, place.country
FROM matches
