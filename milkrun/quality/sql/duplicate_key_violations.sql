-- Key values that several rows share, and how many of those rows differ.
WITH keyed (table_name, key_name, key_value, whole) AS (
    SELECT 'dim_cooperado', 'id_cooperado', id_cooperado::TEXT,
        dense_rank() OVER (ORDER BY t)
    FROM dim_cooperado t
    UNION ALL
    SELECT 'dim_veiculo', 'id_veiculo', id_veiculo::TEXT,
        dense_rank() OVER (ORDER BY t)
    FROM dim_veiculo t
    UNION ALL
    SELECT 'fact_coleta', 'id_coleta', id_coleta::TEXT,
        dense_rank() OVER (ORDER BY t)
    FROM fact_coleta t
    UNION ALL
    SELECT 'fact_processamento', 'id_lote_recebimento', id_lote_recebimento::TEXT,
        dense_rank() OVER (ORDER BY t)
    FROM fact_processamento t
    UNION ALL
    SELECT 'fact_processamento', 'truck_day', id_veiculo || '|' || data_recebimento,
        dense_rank() OVER (ORDER BY t)
    FROM fact_processamento t
)
SELECT
    table_name,
    key_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT whole) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
