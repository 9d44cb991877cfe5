WITH searched AS (
    SELECT date_trunc('week', instant)::DATE AS week_start,
           trim(regexp_replace(translate(param_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               ' +', ' ', 'g'), ' ') AS term,
           count(DISTINCT visitor) AS visitors, count(*) AS searches
    FROM hits JOIN url_query_params USING (msg_id)
    WHERE path = '/search' AND param_name = 'kw' AND term <> ''
    GROUP BY 1, 2
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY visitors DESC, searches DESC, term))::INTEGER AS term_rank,
       term, visitors, searches
FROM searched
QUALIFY term_rank <= 20
