WITH listed AS (
    SELECT msg_id, unnest(string_split(query, '&')) AS piece, generate_subscripts(string_split(query, '&'), 1) AS place
    FROM hits
), named AS (
    SELECT msg_id, split_part(piece, '=', 1) AS param_name, regexp_extract(arg_max(piece, place), '(?s)=(.*)', 1) AS sent
    FROM listed GROUP BY 1, 2
), characters AS (
    -- One token per character, so that a broken byte sequence spoils only itself.
    SELECT *, regexp_extract_all(
        replace(sent, '+', ' '),
        '(?is)%F[0-4](?:%[89AB].){1,3}|%E.(?:%[89AB].){1,2}|%(?:C[2-9A-F]|D.)%[89AB].|%..|.') AS tokens
    FROM named WHERE param_name <> ''
), decoded AS (
    SELECT msg_id, param_name,
           CASE WHEN regexp_full_match(sent, '(?:[^%]|%[0-9A-Fa-f]{2})*')
                THEN list_aggregate([''] || [coalesce(try(url_decode(t)), chr(65533)) FOR t IN tokens], 'string_agg', '')
           END AS param_value
    FROM characters
)
SELECT *, CASE WHEN param_name IN ('g', 'r') THEN nullif(regexp_replace(
              regexp_extract(param_value, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@|:\d*$', '', 'g'), '')
          END AS target_host
FROM decoded
