SELECT sessionid, 'CN' || adplatformproviderid AS tag FROM ad_log WHERE adplatformproviderid <> 0
