-- Each archived line with its verdict and, if it is well formed, its typed values.
WITH split AS (
    SELECT
        *,
        [
            nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(linha || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields,
        'id_coleta,id_cooperado,id_veiculo,data_hora_coleta,'
        || 'volume_coletado_l,temperatura_c,distancia_percorrida_km' AS header
    FROM coleta_csv
),
judged AS (
    SELECT
        *,
        CASE
            WHEN linha IN ('', header, chr(65279) || header) THEN 'skipped'
            WHEN len(fields) != 7 THEN 'field_count'
            WHEN list_bool_or([
                f IS NOT NULL AND (f NOT SIMILAR TO '-?\d+' OR try_cast(f AS BIGINT) IS NULL)
                FOR f IN fields[2:3]
            ]) THEN 'bad_value'
            WHEN fields[4] IS NOT NULL AND (
                fields[4] NOT SIMILAR TO
                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                OR try_cast(fields[4] AS TIMESTAMP) IS NULL
            ) THEN 'bad_value'
            WHEN list_bool_or([f NOT SIMILAR TO '-?(\d+\.?\d*|\.\d+)' FOR f IN fields[5:7]])
                THEN 'bad_value'
            ELSE 'ok'
        END AS parse_status
    FROM split
)
SELECT
    id_linha,
    parse_status,
    if(parse_status = 'ok', fields[1], NULL)::TEXT AS id_coleta,
    if(parse_status = 'ok', fields[2], NULL)::BIGINT AS id_cooperado,
    if(parse_status = 'ok', fields[3], NULL)::BIGINT AS id_veiculo,
    if(parse_status = 'ok', fields[4], NULL)::TIMESTAMP AS data_hora_coleta,
    if(parse_status = 'ok', fields[5], NULL)::DOUBLE AS volume_coletado_l,
    if(parse_status = 'ok', fields[6], NULL)::DOUBLE AS temperatura_c,
    if(parse_status = 'ok', fields[7], NULL)::DOUBLE AS distancia_percorrida_km
FROM judged
WHERE parse_status != 'skipped'
