SELECT sessionid, requestmode, processnode, iseffective, isbilling, iswin, appid, appname, adpayment, winprice, provincename, cityname FROM ad_log l WHERE (coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '')
