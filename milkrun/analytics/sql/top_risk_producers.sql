-- Each municipality's three producers with the most milk in rejected lots.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
spoiled AS (
    SELECT DISTINCT id_veiculo, data_recebimento AS data_operacao, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
),
at_risk AS (
    SELECT id_cooperado, round(sum(volume_coletado_l), 2) AS risk_litres
    FROM silver
    JOIN spoiled USING (id_veiculo, data_operacao)
    GROUP BY ALL
),
homes AS (
    SELECT id_cooperado, min(municipio) AS municipio FROM dim_cooperado GROUP BY ALL
)
SELECT
    municipio,
    (row_number() OVER rivals)::INTEGER AS risk_rank,
    id_cooperado,
    risk_litres
FROM at_risk
JOIN homes USING (id_cooperado)
WHERE risk_litres > 0
WINDOW rivals AS (PARTITION BY municipio ORDER BY risk_litres DESC, id_cooperado)
QUALIFY risk_rank <= 3
