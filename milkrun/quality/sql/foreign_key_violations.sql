-- Pickups and lots that name an unregistered producer or truck.
SELECT
    'fact_coleta' AS table_name,
    id_coleta::TEXT AS row_key,
    'id_cooperado' AS column_name,
    id_cooperado AS missing_id
FROM fact_coleta
ANTI JOIN dim_cooperado USING (id_cooperado)
WHERE id_cooperado IS NOT NULL
UNION ALL
SELECT
    'fact_coleta' AS table_name,
    id_coleta::TEXT AS row_key,
    'id_veiculo' AS column_name,
    id_veiculo AS missing_id
FROM fact_coleta
ANTI JOIN dim_veiculo USING (id_veiculo)
WHERE id_veiculo IS NOT NULL
UNION ALL
SELECT
    'fact_processamento' AS table_name,
    id_lote_recebimento::TEXT AS row_key,
    'id_veiculo' AS column_name,
    id_veiculo AS missing_id
FROM fact_processamento
ANTI JOIN dim_veiculo USING (id_veiculo)
WHERE id_veiculo IS NOT NULL
