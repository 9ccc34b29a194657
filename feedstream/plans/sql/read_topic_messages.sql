-- Every stored message of topic 'tweets', copies included.
SELECT * FROM messages WHERE topic = 'tweets'
