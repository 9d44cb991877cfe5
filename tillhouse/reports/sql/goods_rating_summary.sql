WITH kept AS (
    SELECT *, CASE WHEN json_valid(assetsViedoJSON) THEN json_extract_string(assetsViedoJSON, '$[*]') END AS media
    FROM reviews WHERE starScore BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY goodsId, userId, orderGoodsId ORDER BY instant DESC, msg_id DESC) = 1
)
SELECT dim_key AS goodsId, name AS goodsName, count(*) AS reviews, count(*) FILTER (starScore > 3) AS positive,
       count(*) FILTER (starScore = 3) AS neutral, count(*) FILTER (starScore < 3) AS negative,
       avg(starScore) AS avg_stars, count(*) FILTER (len(media) > 0) AS with_media,
       count(*) FILTER (len([link FOR link IN media IF link ILIKE '%.mp4']) > 0) AS with_video
FROM kept JOIN dim_sync ON dim_name = 'goods' AND dim_key::VARCHAR = kept.goodsId
GROUP BY 1, 2
