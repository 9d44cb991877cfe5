WITH levels AS (
    SELECT row_key AS goodsId, seq, committed, event_type,
           try_cast(regexp_extract(cols['goodsStock'], '^[+-]?\d+$') AS BIGINT) AS stock,
           IF(event_type = 'delete', false,
              stock <= try_cast(regexp_extract(cols['warnStock'], '^[+-]?\d+$') AS BIGINT)) AS low
    FROM log_changes WHERE src_table = 'goods' AND low IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (NOT low) OVER own AS run, lead(committed) OVER own AS next_time,
           lead(IF(event_type = 'delete', 'delete', 'restock')) OVER own AS next_event
    FROM levels WINDOW own AS (PARTITION BY goodsId ORDER BY seq)
)
SELECT goodsId, min(seq) AS start_seq, first(committed ORDER BY seq) AS started_at,
       last(next_time ORDER BY seq) AS ended_at, last(next_event ORDER BY seq) AS ended_by,
       count(*) AS changes, min(stock) AS min_stock
FROM runs
WHERE low
GROUP BY goodsId, run
