SELECT l.sessionid,
  (l.requestmode = 1 AND l.processnode >= 1)::BIGINT AS rawReq,
  (l.requestmode = 1 AND l.processnode >= 2)::BIGINT AS effReq,
  (l.requestmode = 1 AND l.processnode = 3)::BIGINT AS adReq,
  (l.iseffective = 1 AND l.isbilling = 1 AND l.isbid = 1 AND l.adorderid <> 0)::BIGINT AS rtbReq,
  (l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1)::BIGINT AS winReq,
  (l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 AND NOT (l.isbid = 1 AND l.adorderid <> 0))::BIGINT AS winReqExclusive,
  (l.requestmode = 2 AND l.iseffective = 1)::BIGINT AS adShow,
  (l.requestmode = 3 AND l.iseffective = 1)::BIGINT AS adClick,
  CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.winprice / 1000.0 ELSE 0.0 END AS adCost,
  CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.adpayment / 1000.0 ELSE 0.0 END AS adPayment
FROM ad_log l
