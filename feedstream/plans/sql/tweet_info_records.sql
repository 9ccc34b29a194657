-- Every status as an engagement record, values unchanged.
SELECT id AS "Id", favorite_count AS "favCount", retweet_count AS "retweetCount",
       lang AS "tweetLang", place.country AS country
FROM statuses
