-- The producers in each rejected lot, with their shares of the milk.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
deliveries AS (
    SELECT
        id_cooperado,
        id_veiculo,
        data_operacao AS data_recebimento,
        count(*) AS visits,
        sum(volume_coletado_l) AS volume_enviado_lt
    FROM silver
    GROUP BY ALL
),
shares AS (
    SELECT *, volume_enviado_lt / nullif(sum(volume_enviado_lt) OVER truck_day, 0) AS volume_share
    FROM deliveries
    WINDOW truck_day AS (PARTITION BY id_veiculo, data_recebimento)
),
rejected AS (
    SELECT DISTINCT id_lote_recebimento, id_veiculo, data_recebimento, motivo_rejeicao
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
)
SELECT rejected.*, id_cooperado, coalesce(visits, 0) AS stops, volume_enviado_lt, volume_share
FROM rejected
LEFT JOIN shares USING (id_veiculo, data_recebimento)
