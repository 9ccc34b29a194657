WITH tags AS (
  SELECT DISTINCT id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
         unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS hashtag
  FROM statuses
), counts AS (
  SELECT hour_start, hashtag, count(*) AS posts
  FROM tags WHERE starts_with(hashtag, '#') AND hashtag <> '#'
  GROUP BY ALL
)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY posts DESC, encode(hashtag)) AS INTEGER) AS rank, hashtag, posts
FROM counts
QUALIFY rank <= 10
