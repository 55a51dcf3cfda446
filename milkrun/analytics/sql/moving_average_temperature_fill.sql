-- Missing temperatures filled with the mean reading of the truck's five pickups before.
WITH averaged AS (
    SELECT
        *,
        temperatura_c AS reading,
        if(id_veiculo IS NULL OR data_hora_coleta IS NULL, NULL, avg(temperatura_c) OVER w)
            AS recent
    FROM fact_coleta
    WINDOW w AS (
        PARTITION BY id_veiculo, data_hora_coleta IS NULL
        ORDER BY data_hora_coleta, id_coleta NULLS LAST, temperatura_c NULLS LAST
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    id_coleta,
    id_veiculo,
    data_hora_coleta,
    coalesce(reading, recent, 4) AS temperatura_c,
    (reading IS NULL)::INTEGER AS flag_sensor_falho,
    if(reading IS NOT NULL, 'sensor', if(recent IS NOT NULL, 'average', 'default')) AS fill_source
FROM averaged
