-- Log lines under their published field names, with null for a lone dash.
SELECT msg_id, nullif(uid, '-') AS uid, nullif(address, '-') AS ip, nullif(logname, '-') AS logname,
       logged AS requestTime, method AS requestMethod, url AS requestUrl, protocol AS requestProtocol,
       query AS queryString, status AS responseStatus, IF(bytes = '-', '0', bytes) AS responseBodyBytes,
       nullif(referer, '-') AS referer, nullif(agent, '-') AS userAgent, nullif(cookie, '-') AS cookie,
       nullif(addr, '-') AS addr, layout
FROM log_lines
