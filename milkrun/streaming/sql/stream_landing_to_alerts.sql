-- The silver rows and temperature alerts of the well-formed archived lines, and the rejections in
-- the lot feed. Empty text becomes null on its way through CSV.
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
),
pickups AS (
    SELECT
        fields[1] AS source_id,
        try_cast(fields[2] AS BIGINT) AS id_cooperado,
        try_cast(fields[3] AS BIGINT) AS id_veiculo,
        try_cast(fields[4] AS TIMESTAMP)::DATE AS data_operacao,
        try_cast(fields[5] AS DOUBLE) AS volume_coletado_l,
        try_cast(fields[6] AS DOUBLE) AS reading
    FROM judged
    WHERE parse_status = 'ok'
)
SELECT
    'silver' AS record_type,
    pickups.* REPLACE (coalesce(reading, 4.0) AS reading),
    (pickups.reading IS NULL)::INTEGER AS flag_sensor_falho
FROM pickups
JOIN dim_cooperado USING (id_cooperado)
UNION ALL BY NAME
SELECT 'temperature' AS record_type, * FROM pickups WHERE reading NOT BETWEEN 2 AND 6
UNION ALL BY NAME
SELECT
    'rejection' AS record_type,
    nullif(id_lote_recebimento, '') AS source_id,
    id_veiculo,
    data_recebimento AS data_operacao,
    acidez_ph AS reading,
    nullif(motivo_rejeicao, '') AS motivo_rejeicao
FROM processamento_incremento
WHERE status_lote = 'Rejeitado'
