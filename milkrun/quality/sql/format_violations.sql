-- Malformed plates and pickup ids.
SELECT
    'dim_veiculo' AS table_name,
    id_veiculo::TEXT AS row_key,
    'placa' AS column_name,
    placa AS bad_value
FROM dim_veiculo
WHERE NOT regexp_full_match(placa, '[A-Z]{3}[0-9][A-Z][0-9]{2}')
UNION ALL
SELECT
    'fact_coleta' AS table_name,
    id_coleta::TEXT AS row_key,
    'id_coleta' AS column_name,
    id_coleta AS bad_value
FROM fact_coleta
WHERE NOT regexp_full_match(id_coleta, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
