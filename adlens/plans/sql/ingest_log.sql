WITH kept AS (SELECT string_split(value, ',') AS f FROM log_lines WHERE len(string_split(value, ',')) >= 85)
SELECT
  f[1] AS sessionid,
  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[2] AS INTEGER), 0) ELSE 0 END::INTEGER AS advertisersid,
  CASE WHEN regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CAST(regexp_replace(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END::DOUBLE AS adprice,
  f[15] AS appname,
  CASE WHEN regexp_full_match(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END::DOUBLE AS winprice,
  f[84] AS channelid,
  CASE WHEN regexp_full_match(f[85], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[85] AS INTEGER), 0) ELSE 0 END::INTEGER AS mediatype
FROM kept
