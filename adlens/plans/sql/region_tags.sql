SELECT sessionid, 'ZP' || provincename AS tag FROM ad_log WHERE coalesce(provincename, '') <> ''
UNION ALL
SELECT sessionid, 'ZC' || cityname AS tag FROM ad_log WHERE coalesce(cityname, '') <> ''
