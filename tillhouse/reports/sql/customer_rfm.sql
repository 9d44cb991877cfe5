WITH buyers AS (
    SELECT userId, (max(max(created::DATE)) OVER () - max(created::DATE))::INTEGER AS recency_days,
           count(*) AS frequency, sum(realTotalMoney) AS spent, count(*) OVER () AS n
    FROM current_orders
    WHERE isPay = 1 AND isRefund = 0 AND dataFlag <> -1 AND created IS NOT NULL
    GROUP BY userId
)
SELECT userId, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS m_score
FROM buyers
