-- Keyed JSON post and counts records per (rule, matching status), on the rule's two topics.
WITH matches AS (
SELECT s.*, k.topic
FROM statuses s
JOIN keywords k
  ON s.text IS NOT NULL AND k.keyword IS NOT NULL
 AND CASE
       WHEN contains(k.keyword, ' ') THEN false
       WHEN k.keyword = '' THEN NOT (s.text <> '' AND trim(s.text, ' ') = '')
       ELSE contains(s.text, k.keyword)
     END
)
SELECT topic, CAST(id AS VARCHAR) AS key,
       encode(CAST(json_object(
         'Id', id,
         'text', replace(text, chr(10), ' '),
         'userScreenName', "user".screen_name,
         'tweetDate', strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
       ) AS VARCHAR)) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM matches
UNION ALL
SELECT topic || '-info' AS topic, CAST(id AS VARCHAR) AS key,
       encode(CAST(json_object(
         'Id', id,
         'favCount', favorite_count,
         'retweetCount', retweet_count,
         'tweetLang', lang,
         'country', place.country
       ) AS VARCHAR)) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM matches
