-- The latest delivery of each post id: by received_at, then the counts, nulls lowest.
-- Rows still tied are broken by the remaining columns in order, nulls lowest, as the
-- Spark job does; any of them would be a right answer.
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC NULLS LAST, favorite_count DESC NULLS LAST,
             retweet_count DESC NULLS LAST, text DESC NULLS LAST,
             ("user" IS NULL), "user".screen_name DESC NULLS LAST,
             created_at DESC NULLS LAST, lang DESC NULLS LAST,
             (place IS NULL), place.country DESC NULLS LAST
  ) AS rn
  FROM statuses
)
WHERE rn = 1
