-- Pairs of ids with the same producer, truck and volume, at most ten minutes apart.
WITH entries AS (
    SELECT DISTINCT id_coleta, id_cooperado, id_veiculo, data_hora_coleta, volume_coletado_l
    FROM fact_coleta
)
SELECT
    id_cooperado,
    id_veiculo,
    volume_coletado_l,
    a.id_coleta AS first_id,
    a.data_hora_coleta AS first_time,
    b.id_coleta AS second_id,
    b.data_hora_coleta AS second_time
FROM entries a
JOIN entries b USING (id_cooperado, id_veiculo, volume_coletado_l)
WHERE first_id != second_id
    AND second_time BETWEEN first_time AND first_time + INTERVAL 10 MINUTE
    AND (first_time < second_time OR first_id < second_id)
