-- Every status as a post record with its text on one line.
SELECT id AS "Id", replace(text, chr(10), ' ') AS text,
       "user".screen_name AS "userScreenName", created_at AS "tweetDate"
FROM statuses
