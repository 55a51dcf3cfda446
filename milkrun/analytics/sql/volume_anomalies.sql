-- Pickups beyond one and a half interquartile ranges from their producer's quartiles.
WITH quartiles AS (
    SELECT
        id_cooperado,
        quantile_cont(volume_coletado_l, 0.25) AS q1,
        quantile_cont(volume_coletado_l, 0.75) AS q3
    FROM fact_coleta
    GROUP BY ALL
)
SELECT
    id_coleta,
    id_cooperado,
    data_hora_coleta,
    volume_coletado_l,
    q1,
    q3,
    if(volume_coletado_l < q1, 'low', 'high') AS side
FROM fact_coleta
JOIN quartiles USING (id_cooperado)
WHERE greatest(q1 - volume_coletado_l, volume_coletado_l - q3) - 1.5 * (q3 - q1) > 0.000001
