-- One unkeyed one-line text message per (rule, matching status), on the rule's topic.
SELECT k.topic, NULL::VARCHAR AS key, encode(replace(s.text, chr(10), ' ')) AS value,
       NULL::MAP(VARCHAR, VARCHAR) AS properties
FROM statuses s
JOIN keywords k
  ON s.text IS NOT NULL AND k.keyword IS NOT NULL
 AND CASE
       WHEN contains(k.keyword, ' ') THEN false
       WHEN k.keyword = '' THEN NOT (s.text <> '' AND trim(s.text, ' ') = '')
       ELSE contains(s.text, k.keyword)
     END
