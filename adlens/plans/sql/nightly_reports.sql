WITH kept AS (SELECT string_split(value, ',') AS f FROM log_lines WHERE len(string_split(value, ',')) >= 85), ingested AS (
  SELECT f[25] AS provincename,
    f[26] AS cityname,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END::INTEGER AS requestmode,
    CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END::INTEGER AS processnode,
    CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END::INTEGER AS iseffective,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END::INTEGER AS isbilling,
    CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END::INTEGER AS isbid,
    CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END::INTEGER AS iswin,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END::INTEGER AS adorderid,
    CASE WHEN regexp_full_match(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END::DOUBLE AS winprice,
    CASE WHEN regexp_full_match(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CAST(regexp_replace(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END::DOUBLE AS adpayment
  FROM kept
)
SELECT l.provincename, l.cityname,
  count_if(l.requestmode = 1 AND l.processnode >= 1)::BIGINT AS rawReq,
  count_if(l.requestmode = 1 AND l.processnode >= 2)::BIGINT AS effReq,
  count_if(l.requestmode = 1 AND l.processnode = 3)::BIGINT AS adReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.isbid = 1 AND l.adorderid <> 0)::BIGINT AS rtbReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1)::BIGINT AS winReq,
  count_if(l.requestmode = 2 AND l.iseffective = 1)::BIGINT AS adShow,
  count_if(l.requestmode = 3 AND l.iseffective = 1)::BIGINT AS adClick,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.winprice / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adCost,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.adpayment / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adPayment
FROM ingested l GROUP BY l.provincename, l.cityname
