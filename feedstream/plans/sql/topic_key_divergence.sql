-- Keys found on exactly one of the topics 'tweets' and 'tweets-info'.
SELECT key, min(topic) AS only_on
FROM (SELECT DISTINCT key, topic FROM messages
      WHERE topic IN ('tweets', 'tweets-info') AND key IS NOT NULL)
GROUP BY key
HAVING count(*) = 1
