WITH RECURSIVE grp AS (
  SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS m FROM group_lines WHERE regexp_replace(value, '\t+$', '') <> ''
), gedges AS (
  SELECT DISTINCT m[1] AS src, unnest(m) AS dst FROM grp
), und AS (
  SELECT src AS a, dst AS b FROM gedges UNION SELECT dst, src FROM gedges
), verts AS (SELECT DISTINCT a AS id FROM und), reach(id, c) AS (
  SELECT id, id FROM verts UNION SELECT und.b, reach.c FROM reach JOIN und ON reach.id = und.a
), comp AS (SELECT id, min(c) AS component FROM reach GROUP BY id)
SELECT component, array_to_string(list(id ORDER BY id), ',') AS members FROM comp GROUP BY component
