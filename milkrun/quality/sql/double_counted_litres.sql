-- Per producer, its litres after each step that repeats rows on the way to the supplier mart.
WITH pickups AS (
    SELECT *, data_hora_coleta::DATE AS data_recebimento
    FROM fact_coleta
    SEMI JOIN dim_cooperado USING (id_cooperado)
    WHERE volume_coletado_l IS NOT NULL
),
with_lots AS (
    SELECT * FROM pickups LEFT JOIN fact_processamento USING (id_veiculo, data_recebimento)
),
steps (step, id_cooperado, l) AS (
    SELECT 1, id_cooperado, volume_coletado_l FROM (SELECT DISTINCT * FROM pickups)
    UNION ALL
    SELECT 2, id_cooperado, volume_coletado_l FROM pickups
    UNION ALL
    SELECT 3, id_cooperado, volume_coletado_l FROM with_lots
    UNION ALL
    SELECT 4, id_cooperado, volume_coletado_l
    FROM with_lots
    JOIN dim_cooperado into_silver USING (id_cooperado)
    JOIN dim_cooperado into_gold USING (id_cooperado)
)
SELECT
    id_cooperado,
    fsum(l) FILTER (step = 1) AS litres,
    fsum(if(step = 2, l, -l)) FILTER (step IN (1, 2)) AS from_copied_pickups_l,
    fsum(if(step = 3, l, -l)) FILTER (step IN (2, 3)) AS from_several_lots_l,
    fsum(if(step = 4, l, -l)) FILTER (step IN (3, 4)) AS from_repeated_register_l,
    fsum(l) FILTER (step = 4) AS mart_litres
FROM steps
GROUP BY id_cooperado
HAVING count(*) FILTER (step = 4) > count(*) FILTER (step = 1)
