-- Single pickups that exceed their truck's tank.
WITH trucks AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY id_veiculo
)
SELECT
    id_coleta,
    id_veiculo,
    volume_coletado_l,
    tank AS capacidade_carga_l,
    volume_coletado_l - tank AS excess_l
FROM fact_coleta
JOIN trucks USING (id_veiculo)
WHERE volume_coletado_l > tank
