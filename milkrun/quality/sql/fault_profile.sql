-- Faults of pickups and lots per day, and over all days.
WITH facts AS (
    SELECT
        true AS is_pickup,
        data_hora_coleta::DATE AS data_operacao,
        temperatura_c,
        NOT EXISTS (FROM dim_cooperado d WHERE d.id_cooperado = p.id_cooperado) AS orphan
    FROM fact_coleta p
    UNION ALL BY NAME
    SELECT false AS is_pickup, data_recebimento AS data_operacao, status_lote, acidez_ph
    FROM fact_processamento
)
SELECT
    grouping(data_operacao) = 1 AS is_total,
    data_operacao,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (is_pickup AND temperatura_c IS NULL) AS null_temperatures,
    count(*) FILTER (orphan) AS orphan_pickups,
    count(*) FILTER (NOT is_pickup) AS lots,
    count(*) FILTER (status_lote = 'Rejeitado') AS rejected_lots,
    count(*) FILTER (acidez_ph NOT BETWEEN 6.6 AND 6.8) AS bad_ph_lots
FROM facts
GROUP BY GROUPING SETS ((data_operacao), ())
