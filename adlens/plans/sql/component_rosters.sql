WITH RECURSIVE e AS (SELECT src, dst FROM follow_edges), und AS (
  SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e
), verts AS (
  SELECT id FROM person_vertices UNION SELECT src FROM e UNION SELECT dst FROM e
), reach(id, c) AS (
  SELECT id, id FROM verts UNION SELECT und.b, reach.c FROM reach JOIN und ON reach.id = und.a
), comp AS (SELECT id, min(c) AS component FROM reach GROUP BY id),
ids AS (SELECT component, count(*)::BIGINT AS member_count, array_to_string(list(id::VARCHAR ORDER BY id), ',') AS ids FROM comp GROUP BY component),
names AS (SELECT c.component, array_to_string(list(v.name ORDER BY v.name), ',') AS names FROM person_vertices v JOIN comp c ON v.id = c.id WHERE v.name IS NOT NULL GROUP BY c.component)
SELECT i.component, i.member_count, i.ids, coalesce(n.names, '') AS names FROM ids i LEFT JOIN names n ON i.component = n.component
