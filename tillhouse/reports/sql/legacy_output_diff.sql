SELECT DISTINCT * FROM (
    SELECT 'dwd_click_log' AS job, msg_id AS position, unnest(['responseStatus', 'requestDateTime']) AS field,
           unnest([status::VARCHAR, instant::VARCHAR]) AS new_value,
           unnest(['0', IF(hour(local_time) = 12, instant - INTERVAL 12 HOUR, instant)::VARCHAR]) AS legacy_value
    FROM hits
    UNION ALL
    SELECT 'dwd_goods', seq, unnest(['shopCatId1', 'shopCatName1', 'shopCatId2', 'shopCatName2']),
           unnest([shopCatId1, shopCatName1, shopCatId2, shopCatName2]),
           unnest([shopCatId2, shopCatName2, shopCatId1, shopCatName1])
    FROM goods_records WHERE reason IS NULL
)
WHERE new_value IS DISTINCT FROM legacy_value
