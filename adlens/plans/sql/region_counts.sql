SELECT provincename, cityname, count(*)::BIGINT AS ct FROM ad_log GROUP BY provincename, cityname
