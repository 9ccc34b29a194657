-- Lines of the folder holding every status text (null as empty), split on line feeds.
SELECT unnest(string_split(coalesce(text, ''), chr(10))) AS value FROM statuses
