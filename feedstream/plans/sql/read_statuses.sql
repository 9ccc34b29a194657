-- Every stored status, with the eight fields of the status schema.
SELECT id, text, "user", created_at, favorite_count, retweet_count, lang, place
FROM statuses
