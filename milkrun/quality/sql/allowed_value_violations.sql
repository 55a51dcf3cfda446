-- Tank sizes and lot statuses that are not among the allowed ones.
SELECT
    'dim_veiculo' AS table_name,
    id_veiculo::TEXT AS row_key,
    'capacidade_carga_l' AS column_name,
    capacidade_carga_l::TEXT AS bad_value
FROM dim_veiculo
WHERE capacidade_carga_l NOT IN (5000, 10000, 15000)
UNION ALL
SELECT
    'fact_processamento' AS table_name,
    id_lote_recebimento::TEXT AS row_key,
    'status_lote' AS column_name,
    status_lote::TEXT AS bad_value
FROM fact_processamento
WHERE status_lote NOT IN ('Aprovado', 'Rejeitado')
