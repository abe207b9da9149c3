WITH app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_kept AS (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM app_lines WHERE len(f) >= 5
), app_dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM app_kept GROUP BY appid
), named AS (
  SELECT l.*, CASE WHEN coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''
                   THEN coalesce(nullif(l.appname, ''), d.appname, l.appid) ELSE '' END AS app
  FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid
)
SELECT l.provincename, l.cityname, l.app AS appname, l.adplatformproviderid,
  count_if(l.requestmode = 1 AND l.processnode >= 1)::BIGINT AS rawReq,
  count_if(l.requestmode = 1 AND l.processnode >= 2)::BIGINT AS effReq,
  count_if(l.requestmode = 1 AND l.processnode = 3)::BIGINT AS adReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.isbid = 1 AND l.adorderid <> 0)::BIGINT AS rtbReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1)::BIGINT AS winReq,
  count_if(l.requestmode = 2 AND l.iseffective = 1)::BIGINT AS adShow,
  count_if(l.requestmode = 3 AND l.iseffective = 1)::BIGINT AS adClick,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.winprice / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adCost,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.adpayment / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adPayment
FROM named l
GROUP BY GROUPING SETS (
  (), (l.adplatformproviderid), (l.app), (l.app, l.adplatformproviderid),
  (l.provincename, l.cityname), (l.provincename, l.cityname, l.adplatformproviderid),
  (l.provincename, l.cityname, l.app), (l.provincename, l.cityname, l.app, l.adplatformproviderid))
