WITH daily AS (
    SELECT instant::DATE AS view_day, goodsId, count(DISTINCT visitor) AS visitors
    FROM hits WHERE goodsId IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT d.*, coalesce(p.visitors, 0) AS previous_visitors, d.visitors - previous_visitors AS growth
    FROM daily d LEFT JOIN daily p ON p.goodsId = d.goodsId AND p.view_day = d.view_day - 1
)
SELECT view_day, (row_number() OVER (PARTITION BY view_day ORDER BY growth DESC, goodsId))::INTEGER AS trend_rank,
       goodsId, visitors, previous_visitors, growth
FROM grown
WHERE growth > 0
QUALIFY trend_rank <= 10
