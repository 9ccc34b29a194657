-- Pairs of keyword rule and status whose text has a space-separated token holding the keyword.
SELECT k.keyword_id, s.id
FROM statuses s
JOIN keywords k
  ON s.text IS NOT NULL AND k.keyword IS NOT NULL
 AND CASE
       WHEN contains(k.keyword, ' ') THEN false
       WHEN k.keyword = '' THEN NOT (s.text <> '' AND trim(s.text, ' ') = '')
       ELSE contains(s.text, k.keyword)
     END
