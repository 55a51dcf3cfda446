-- Each pair of a pickup and a rejected lot of its truck-day.
SELECT
    id_lote_recebimento,
    lot.id_veiculo,
    data_recebimento,
    motivo_rejeicao,
    id_coleta,
    id_cooperado,
    volume_coletado_l
FROM fact_processamento lot
JOIN fact_coleta pickup
    ON pickup.id_veiculo = lot.id_veiculo AND data_hora_coleta::DATE = data_recebimento
WHERE status_lote = 'Rejeitado'
