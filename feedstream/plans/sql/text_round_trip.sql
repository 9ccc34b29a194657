-- Archived lines of the text topic: one flattened text per status holding 'stream'.
SELECT replace(text, chr(10), ' ') AS value FROM statuses WHERE contains(text, 'stream')
