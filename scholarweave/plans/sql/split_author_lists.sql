-- Author pieces of each distinct line, split on ', ', stripped, empty pieces dropped.
WITH l AS (SELECT DISTINCT ON (row_pos) row_pos, owner, author_list, citations FROM profile_papers),
p AS (SELECT row_pos, owner, citations, unnest(string_split(author_list, ', ')) AS piece,
             unnest(range(len(string_split(author_list, ', ')))) AS pos FROM l)
SELECT row_pos, owner, CAST(pos AS INTEGER) AS author_pos, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS author, citations
FROM p WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''
