WITH cut AS (
    SELECT *, string_split(rtrim(coalesce(place, ''), '省'), '省') AS p,
           string_split(rtrim(coalesce(place, ''), '市'), '市') AS c
    FROM ip_ranges
)
SELECT ip_start, ip_end,
       CASE WHEN len(p) > 1 THEN p[1] || '省' WHEN len(c) > 1 THEN c[1] || '市' ELSE c[1] END AS province,
       CASE WHEN len(p) > 1 THEN p[2] WHEN len(c) > 1 THEN c[2] ELSE '' END AS city
FROM cut
