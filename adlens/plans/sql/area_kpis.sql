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
FROM ad_log l GROUP BY l.provincename, l.cityname
