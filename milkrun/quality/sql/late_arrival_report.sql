-- Per feed and day of receipt, the rows that were on time, late, ahead or undated.
WITH delays (table_name, received_day, delay) AS (
    SELECT 'coleta_incremento', recebido_em::DATE, recebido_em::DATE - data_hora_coleta::DATE
    FROM coleta_incremento
    UNION ALL
    SELECT 'processamento_incremento', recebido_em::DATE, recebido_em::DATE - data_recebimento
    FROM processamento_incremento
)
SELECT
    table_name,
    received_day,
    count(*) AS row_count,
    count(*) FILTER (delay = 0) AS same_day,
    count(*) FILTER (delay > 0) AS late,
    count(*) FILTER (delay < 0) AS future_dated,
    count(*) FILTER (delay IS NULL) AS undated,
    (max(delay) FILTER (delay > 0))::INTEGER AS max_days_late,
    median(delay::DOUBLE) FILTER (delay > 0) AS median_days_late
FROM delays
GROUP BY ALL
