-- Statuses holding the keyword 'stream' (no space in it, so a plain substring test).
SELECT * FROM statuses WHERE contains(text, 'stream')
