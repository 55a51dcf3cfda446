-- Each producer's litres per truck-day, once per lot of that truck-day.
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
)
SELECT
    id_cooperado,
    id_veiculo,
    data_recebimento AS data_operacao,
    volume_enviado_lt,
    id_lote_recebimento,
    status_lote,
    motivo_rejeicao
FROM deliveries
LEFT JOIN fact_processamento USING (id_veiculo, data_recebimento)
