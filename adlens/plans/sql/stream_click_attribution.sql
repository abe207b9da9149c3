WITH shown AS (
  SELECT sessionid, shown_ms, adorderid, adcreativeid FROM ad_impressions
  QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY shown_ms, adorderid, adcreativeid) = 1
)
SELECT DISTINCT sessionid, clicked_ms, shown_ms, adorderid, adcreativeid
FROM ad_clicks JOIN shown USING (sessionid) WHERE clicked_ms >= shown_ms
