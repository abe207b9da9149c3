SELECT sessionid, requestmode, processnode, imei, mac, idfa, openudid, androidid, imeimd5, macmd5, idfasha1, androididsha1 FROM ad_log l WHERE coalesce(l.imei, '') <> '' OR coalesce(l.idfa, '') <> '' OR coalesce(l.mac, '') <> '' OR coalesce(l.androidid, '') <> '' OR coalesce(l.openudid, '') <> '' OR coalesce(l.imeimd5, '') <> '' OR coalesce(l.idfamd5, '') <> '' OR coalesce(l.macmd5, '') <> '' OR coalesce(l.androididmd5, '') <> '' OR coalesce(l.openudidmd5, '') <> '' OR coalesce(l.imeisha1, '') <> '' OR coalesce(l.idfasha1, '') <> '' OR coalesce(l.macsha1, '') <> '' OR coalesce(l.androididsha1, '') <> '' OR coalesce(l.openudidsha1, '') <> ''
