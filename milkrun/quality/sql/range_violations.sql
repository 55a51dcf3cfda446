-- Farm capacities, costs, volumes and distances that are out of bounds.
SELECT
    'dim_cooperado' AS table_name,
    id_cooperado::TEXT AS row_key,
    'capacidade_litros_dia' AS column_name,
    capacidade_litros_dia AS bad_value
FROM dim_cooperado
WHERE NOT (capacidade_litros_dia > 0 AND capacidade_litros_dia < 15000)
UNION ALL
SELECT
    'dim_veiculo' AS table_name,
    id_veiculo::TEXT AS row_key,
    'custo_fixo_km' AS column_name,
    custo_fixo_km AS bad_value
FROM dim_veiculo
WHERE custo_fixo_km <= 0
UNION ALL
SELECT
    'fact_coleta' AS table_name,
    id_coleta::TEXT AS row_key,
    'volume_coletado_l' AS column_name,
    volume_coletado_l AS bad_value
FROM fact_coleta
WHERE volume_coletado_l <= 0
UNION ALL
SELECT
    'fact_coleta' AS table_name,
    id_coleta::TEXT AS row_key,
    'distancia_percorrida_km' AS column_name,
    distancia_percorrida_km AS bad_value
FROM fact_coleta
WHERE distancia_percorrida_km <= 0
