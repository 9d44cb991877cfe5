WITH dated AS (
    SELECT *, date_trunc('week', created)::DATE AS monday, min(monday) OVER (PARTITION BY userId) AS cohort_week,
           max(monday) OVER () AS last_week
    FROM placed_orders WHERE created IS NOT NULL
), grid AS (
    SELECT cohort_week, unnest(generate_series(0, (max(last_week) - cohort_week) // 7))::INTEGER AS week_offset,
           count(DISTINCT userId) AS cohort_size
    FROM dated GROUP BY cohort_week
)
SELECT g.*, count(DISTINCT userId) AS active_buyers, coalesce(sum(realTotalMoney), 0)::DOUBLE AS amount,
       active_buyers / cohort_size AS retention
FROM grid g LEFT JOIN dated d ON d.cohort_week = g.cohort_week AND monday = g.cohort_week + 7 * week_offset
GROUP BY 1, 2, 3
