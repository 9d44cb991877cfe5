WITH texts AS (
    SELECT ogId::VARCHAR AS rowKey, COLUMNS(* EXCLUDE (goodsPrice))::VARCHAR,
           IF(goodsPrice = 0 OR (abs(goodsPrice) >= 1e-3 AND abs(goodsPrice) < 1e7), goodsPrice::VARCHAR,
              regexp_replace(printf('%.14e', goodsPrice), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')) AS goodsPrice
    FROM order_detail_current
)
SELECT rowKey, 'detail' AS family, qualifier, cell_value
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (rowKey)) INTO NAME qualifier VALUE cell_value)
