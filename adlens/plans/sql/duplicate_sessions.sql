WITH r AS (
  SELECT sessionid, count(*) AS n FROM ad_log GROUP BY sessionid HAVING count(*) >= 2
), d AS (
  SELECT sessionid, count(*) AS k FROM (SELECT DISTINCT * FROM ad_log) GROUP BY sessionid
)
SELECT r.sessionid, r.n::BIGINT AS n_rows, d.k::BIGINT AS n_distinct FROM r JOIN d ON r.sessionid = d.sessionid
