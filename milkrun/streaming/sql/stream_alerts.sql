-- One alert per rejected lot and per temperature excursion.
SELECT
    'rejection' AS alert_type,
    1 AS priority,
    id_lote_recebimento AS source_id,
    id_veiculo,
    data_recebimento AS alert_day,
    acidez_ph AS reading,
    motivo_rejeicao
FROM fact_processamento
WHERE status_lote = 'Rejeitado'
UNION ALL
SELECT 'temperature', 2, id_coleta, id_veiculo, data_hora_coleta::DATE, temperatura_c, NULL
FROM fact_coleta
WHERE temperatura_c NOT BETWEEN 2 AND 6
