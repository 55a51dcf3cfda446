-- Lot verdicts by the warmest reading of the truck-day.
WITH peaks AS (
    SELECT
        id_veiculo,
        data_hora_coleta::DATE AS data_recebimento,
        ceil(max(temperatura_c))::BIGINT AS peak_c
    FROM fact_coleta
    GROUP BY ALL
)
SELECT
    peak_c,
    count(*) AS lots,
    count(*) FILTER (status_lote = 'Rejeitado') AS rejected_lots,
    count(*) FILTER (
        status_lote = 'Rejeitado' AND motivo_rejeicao = 'Temperatura'
    ) AS rejected_for_temperature,
    rejected_lots / lots AS rejection_rate,
    avg(acidez_ph) AS mean_ph
FROM fact_processamento
LEFT JOIN peaks USING (id_veiculo, data_recebimento)
GROUP BY peak_c
