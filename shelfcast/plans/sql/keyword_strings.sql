-- Each listed keyword string with the words that are asked for.
SELECT DISTINCT keywords, [trim(piece, ' ') FOR piece IN string_split(keywords, ',')[1:5]] AS words
FROM keyword_groups
WHERE keywords IS NOT NULL
