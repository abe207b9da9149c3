WITH grp AS (
  SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS m FROM group_lines WHERE regexp_replace(value, '\t+$', '') <> ''
), gedges AS (
  SELECT DISTINCT m[1] AS src, unnest(m) AS dst FROM grp
)
SELECT src, dst FROM gedges
