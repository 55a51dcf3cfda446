-- Per truck-day, whether its pickups reached the factory as exactly one lot.
WITH dated AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao FROM fact_coleta
),
collected AS (
    SELECT id_veiculo, data_operacao, count(*) AS stops, sum(volume_coletado_l) AS litres
    FROM dated
    GROUP BY ALL
),
unloaded AS (
    SELECT id_veiculo, data_recebimento AS data_operacao, count(*) AS tests
    FROM fact_processamento
    GROUP BY ALL
)
SELECT
    id_veiculo,
    data_operacao,
    coalesce(stops, 0) AS pickups,
    coalesce(tests, 0) AS lots,
    litres,
    CASE
        WHEN stops IS NULL THEN 'no_pickup'
        WHEN tests IS NULL THEN 'no_lot'
        WHEN tests > 1 THEN 'several_lots'
        ELSE 'matched'
    END AS outcome
FROM collected
FULL JOIN unloaded USING (id_veiculo, data_operacao)
WHERE id_veiculo IS NOT NULL AND data_operacao IS NOT NULL
