-- Pickups stamped later than they were loaded.
WITH loaded AS (
    SELECT 'fact_coleta' AS table_name, TIMESTAMP '2025-04-01' AS as_of, * FROM fact_coleta
    UNION ALL BY NAME
    SELECT 'coleta_incremento' AS table_name, recebido_em AS as_of, * FROM coleta_incremento
)
SELECT
    table_name,
    id_coleta,
    id_veiculo,
    data_hora_coleta,
    as_of,
    (data_hora_coleta::DATE - as_of::DATE)::INTEGER AS days_ahead
FROM loaded
WHERE data_hora_coleta > as_of
