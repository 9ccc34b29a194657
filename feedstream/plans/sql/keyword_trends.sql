-- Distinct matching posts per keyword rule and UTC hour of their creation.
SELECT k.keyword_id, date_trunc('hour', s.created_at) AS hour_start, count(DISTINCT s.id) AS posts
FROM statuses s
JOIN keywords k
  ON s.text IS NOT NULL AND k.keyword IS NOT NULL
 AND CASE
       WHEN contains(k.keyword, ' ') THEN false
       WHEN k.keyword = '' THEN NOT (s.text <> '' AND trim(s.text, ' ') = '')
       ELSE contains(s.text, k.keyword)
     END
GROUP BY ALL
