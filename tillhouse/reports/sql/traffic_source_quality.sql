WITH visits AS (
    SELECT visitor, first(msg_id ORDER BY instant, msg_id) AS first_id,
           lower(first(referer_host ORDER BY instant, msg_id)) AS site,
           count(DISTINCT path) <= 1 AS bounced, count(goodsId) AS goods_views
    FROM session_hits GROUP BY visitor, visit
)
SELECT CASE WHEN site IS NULL THEN 'direct' WHEN site = 'www.mall.example' THEN 'internal' ELSE site END AS source,
       coalesce(lower(param_value), '') AS campaign, count(*) AS sessions, count(DISTINCT visitor) AS visitors,
       count(*) FILTER (bounced) AS bounces, bounces / sessions AS bounce_rate, avg(goods_views) AS avg_goods_views
FROM visits LEFT JOIN url_query_params ON msg_id = first_id AND param_name = 'campaign'
GROUP BY 1, 2
