WITH checked AS (
    SELECT msg_id, instant, ogId, l.orderId,
           CASE WHEN ogId IS NULL THEN 'no_line'
                WHEN r.goodsId IS DISTINCT FROM l.goodsId::VARCHAR THEN 'other_goods'
                WHEN o.orderId IS NULL THEN 'no_order'
                WHEN r.userId IS DISTINCT FROM o.userId::VARCHAR THEN 'other_user'
                WHEN orderStatus <> 2 OR received IS NULL OR received > instant THEN 'not_received' END AS doubt
    FROM reviews r
    LEFT JOIN current_lines l ON ogId::VARCHAR = orderGoodsId
    LEFT JOIN current_orders o ON o.orderId = l.orderId
)
SELECT msg_id,
       coalesce(doubt, IF(row_number() OVER (PARTITION BY ogId, doubt ORDER BY instant, msg_id) = 1, 'verified', 'repeat'))
           AS verdict,
       orderId
FROM checked
