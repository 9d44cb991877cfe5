-- The province and city of every client address, empty if unknown.
SELECT ip, coalesce(province, '') AS province, coalesce(city, '') AS city
FROM lookup_ip_location LEFT JOIN split_province_city USING (ip_start)
