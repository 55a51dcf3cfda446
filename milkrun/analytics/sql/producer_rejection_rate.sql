-- The share of each producer's pickup days that ended in a rejected lot.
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
SELECT
    id_cooperado,
    count(DISTINCT data_operacao) AS pickup_days,
    count(DISTINCT data_operacao) FILTER (rejected) AS rejected_days,
    rejected_days / nullif(pickup_days, 0) AS rejection_rate
FROM silver
LEFT JOIN spoiled USING (id_veiculo, data_operacao)
GROUP BY id_cooperado
