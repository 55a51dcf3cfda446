-- The size of every table that a full refresh stores, and the pickups that it discards.
-- Empty text becomes null on its way through CSV.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
farms AS (
    SELECT DISTINCT nullif(nome_fazenda, ''), nullif(municipio, '')
    FROM dim_cooperado SEMI JOIN silver USING (id_cooperado)
),
fleet AS (
    SELECT DISTINCT nullif(placa, ''), capacidade_carga_l, custo_fixo_km
    FROM dim_veiculo SEMI JOIN silver USING (id_veiculo)
)
SELECT 'raw_dim_cooperado' AS item, count(*) AS row_count FROM dim_cooperado
UNION ALL SELECT 'raw_dim_veiculo', count(*) FROM dim_veiculo
UNION ALL SELECT 'raw_fact_coleta', count(*) FROM fact_coleta
UNION ALL SELECT 'raw_fact_processamento', count(*) FROM fact_processamento
UNION ALL SELECT 'silver_fact_coleta', count(*) FROM silver
UNION ALL SELECT 'silver_fact_processamento', count(*) FROM fact_processamento
UNION ALL SELECT 'gold_kpi_fornecedor', count(*) FROM farms
UNION ALL SELECT 'gold_kpi_logistica', count(*) FROM fleet
UNION ALL SELECT 'descartados', (SELECT count(*) FROM fact_coleta) - count(*) FROM silver
