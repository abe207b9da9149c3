WITH app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_kept AS (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM app_lines WHERE len(f) >= 5
), app_dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM app_kept GROUP BY appid
), spend AS (
  SELECT l.provincename, coalesce(nullif(l.appname, ''), d.appname, l.appid) AS appname,
    sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.adpayment ELSE 0.0 END) / 1000 AS adPayment
  FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid WHERE (coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '') GROUP BY 1, 2
), ranked AS (
  SELECT provincename, row_number() OVER (PARTITION BY provincename ORDER BY adPayment DESC, appname ASC)::INTEGER AS rank, appname, adPayment
  FROM spend WHERE adPayment > 0
)
SELECT provincename, rank, appname, adPayment FROM ranked WHERE rank <= 3
