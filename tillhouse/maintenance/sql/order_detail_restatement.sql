WITH restated AS (
    SELECT ogId, g.goodsName, g.goodsThirdCatId, g.goodsThirdCatName, g.goodsSecondCatId, g.goodsSecondCatName,
           g.goodsFirstCatId, g.goodsFirstCatName, coalesce(g.shopId, 0) AS shopId, coalesce(g.areaId, 0) AS areaId,
           IF(g.shopId IS NULL, '', g.shopName) AS shopName, IF(g.shopId IS NULL, '', g.shopCompany) AS shopCompany,
           coalesce(g.cityId, 0) AS cityId, IF(g.cityId IS NULL, '', g.cityName) AS cityName,
           coalesce(g.regionId, 0) AS regionId, IF(g.regionId IS NULL, '', g.regionName) AS regionName
    FROM order_detail_current JOIN goods_paths g USING (goodsId)
    WHERE g.goodsFirstCatId IS NOT NULL
), paired AS (
    SELECT ogId, to_json(o) AS old_row, to_json(n) AS new_row, unnest(json_keys(to_json(n))) AS field
    FROM order_detail_current o JOIN restated n USING (ogId)
)
SELECT ogId, field, json_extract_string(old_row, field) AS old_value, json_extract_string(new_row, field) AS new_value
FROM paired
WHERE old_value IS DISTINCT FROM new_value
