-- Whether each feed met its service level at 18:00 on 2025-04-07.
WITH latest AS (
    SELECT
        'cooperado_incremento' AS table_name,
        max(recebido_em) AS last_received,
        NULL::DATE AS newest_day
    FROM cooperado_incremento
    WHERE recebido_em <= TIMESTAMP '2025-04-07 18:00:00'
    UNION ALL
    SELECT
        'coleta_incremento' AS table_name,
        max(recebido_em) AS last_received,
        max(data_hora_coleta::DATE) FILTER (
            data_hora_coleta::DATE <= DATE '2025-04-07'
        ) AS newest_day
    FROM coleta_incremento
    WHERE recebido_em <= TIMESTAMP '2025-04-07 18:00:00'
    UNION ALL
    SELECT
        'processamento_incremento' AS table_name,
        max(recebido_em) AS last_received,
        max(data_recebimento) FILTER (
            data_recebimento <= DATE '2025-04-07'
        ) AS newest_day
    FROM processamento_incremento
    WHERE recebido_em <= TIMESTAMP '2025-04-07 18:00:00'
)
SELECT
    table_name,
    last_received,
    date_diff('microsecond', last_received, TIMESTAMP '2025-04-07 18:00:00') / 3.6e9 AS age_hours,
    newest_day,
    coalesce(
        if(table_name = 'cooperado_incremento', age_hours > 24, newest_day < DATE '2025-04-07'),
        true
    ) AS stale
FROM latest
