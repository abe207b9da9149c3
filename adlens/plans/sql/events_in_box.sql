WITH boxed AS (
  SELECT l.*, TRY_CAST(trim(l.long) AS DOUBLE) AS lon_value, TRY_CAST(trim(l.lat) AS DOUBLE) AS lat_value
  FROM ad_log l
  WHERE regexp_full_match(coalesce(l.long, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND regexp_full_match(coalesce(l.lat, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
), in_box AS (
  SELECT * FROM boxed WHERE lon_value BETWEEN 73 AND 136 AND lat_value BETWEEN 3 AND 54
)
SELECT sessionid, long, lat, lon_value, lat_value FROM in_box
