WITH posts AS (
  SELECT keyword_id, id, min(created_at) AS made
  FROM statuses, keywords
  WHERE keyword NOT LIKE '% %' AND CASE WHEN keyword = '' THEN text = '' OR trim(text, ' ') <> '' ELSE contains(text, keyword) END
  GROUP BY ALL
), marked AS (
  SELECT *, coalesce(made - lag(made) OVER w >= INTERVAL 30 MINUTE, true) AS opens
  FROM posts WINDOW w AS (PARTITION BY keyword_id ORDER BY made, id)
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY keyword_id ORDER BY made, id) AS burst FROM marked
)
SELECT keyword_id, min(made) AS start, max(made) AS stop, count(*) AS posts
FROM numbered GROUP BY keyword_id, burst
