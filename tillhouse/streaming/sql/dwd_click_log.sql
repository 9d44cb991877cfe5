SELECT nullif(uid, '-') AS uid, nullif(address, '-') AS ip, logged AS requestTime, method AS requestMethod,
       url AS requestUrl, protocol AS requestProtocol, status AS responseStatus,
       IF(bytes = '-', '0', bytes) AS responseBodyBytes, nullif(referer, '-') AS referer,
       nullif(agent, '-') AS userAgent, referer_host AS referDomain, province, city,
       strftime(instant, '%Y-%m-%d %H:%M:%S') AS requestDateTime
FROM hits JOIN client_places ON client_places.ip = address
