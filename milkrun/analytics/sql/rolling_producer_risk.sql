-- Each producer's litres, and their share at risk, over the last 30 days.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
spoiled AS (
    SELECT DISTINCT id_veiculo, data_recebimento AS data_operacao, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
)
SELECT DISTINCT ON (id_cooperado, data_operacao)
    id_cooperado,
    data_operacao,
    sum(volume_coletado_l) OVER recent AS litres_30d,
    sum(if(rejected, volume_coletado_l, 0)) OVER recent AS risk_litres_30d,
    100 * risk_litres_30d / litres_30d AS risk_pct_30d
FROM silver
LEFT JOIN spoiled USING (id_veiculo, data_operacao)
WHERE data_operacao IS NOT NULL AND volume_coletado_l > 0
WINDOW recent AS (
    PARTITION BY id_cooperado ORDER BY data_operacao RANGE INTERVAL 29 DAY PRECEDING
)
