SELECT visitor, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS hits, count(goodsId) AS goods_views,
       first(path ORDER BY instant, msg_id) AS entry_path, last(path ORDER BY instant, msg_id) AS exit_path
FROM session_hits
GROUP BY visitor, visit
