WITH stop AS (SELECT DISTINCT value AS word FROM stopword_lines), kw_pieces AS (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL
), kw AS (
  SELECT sessionid, 'K' || w AS tag FROM kw_pieces
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
)
SELECT sessionid, tag FROM kw
