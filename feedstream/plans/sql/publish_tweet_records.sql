-- Keyed JSON post and counts records of each status holding 'stream', on two topics.
WITH matches AS (SELECT * FROM statuses WHERE contains(text, 'stream'))
SELECT 'tweets' AS topic, CAST(id AS VARCHAR) AS key,
       encode(CAST(json_object(
         'Id', id,
         'text', replace(text, chr(10), ' '),
         'userScreenName', "user".screen_name,
         'tweetDate', strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
       ) AS VARCHAR)) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM matches
UNION ALL
SELECT 'tweets-info' AS topic, CAST(id AS VARCHAR) AS key,
       encode(CAST(json_object(
         'Id', id,
         'favCount', favorite_count,
         'retweetCount', retweet_count,
         'tweetLang', lang,
         'country', place.country
       ) AS VARCHAR)) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM matches
