-- Publication rows whose trimmed owner is a trimmed roster name, repeats kept.
SELECT m.researcher AS owner, m.roster_pos, p.row_pos, p.title, p.author_list, p.venue, p.citations, p.year
FROM profile_papers p JOIN (SELECT roster_pos, regexp_replace(researcher, '^\s+|\s+$', '', 'g') AS researcher FROM faculty_roster) m
  ON regexp_replace(p.owner, '^\s+|\s+$', '', 'g') = m.researcher
