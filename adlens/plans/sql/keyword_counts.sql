WITH stop AS (SELECT DISTINCT value AS word FROM stopword_lines), ev AS (SELECT row_number() OVER () AS ev, keywords FROM ad_log), kw_pieces AS (
  SELECT ev, unnest(string_split(keywords, '|')) AS w FROM ev WHERE keywords IS NOT NULL
), kw AS (
  SELECT ev, 'K' || w AS tag FROM kw_pieces
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
)
SELECT substr(tag, 2) AS keyword, count(*)::BIGINT AS occurrences, count(DISTINCT ev)::BIGINT AS events FROM kw GROUP BY 1
