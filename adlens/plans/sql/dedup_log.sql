SELECT sessionid, requestmode, processnode, iseffective, isbilling, isbid, iswin, adpayment, winprice, requestdate, appid, appname FROM (SELECT DISTINCT * FROM ad_log)
