WITH app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_new AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM app_lines
  WHERE len(f) >= 5 AND f[5] <> '' AND f[2] <> '' GROUP BY f[5]
), published AS (
  SELECT appid, appname FROM app_registry WHERE appid NOT IN (SELECT appid FROM app_new)
  UNION ALL SELECT appid, appname FROM app_new
)
SELECT l.sessionid, l.appid, l.appname, coalesce(nullif(l.appname, ''), d.appname) AS resolved_name FROM ad_log l LEFT JOIN published d ON l.appid = d.appid WHERE (coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '')
