-- Pickups measured outside 2 to 6 degrees.
SELECT
    id_coleta,
    id_cooperado,
    id_veiculo,
    data_hora_coleta,
    temperatura_c,
    if(temperatura_c < 2, 'cold', 'warm') AS side,
    least(abs(temperatura_c - 2), abs(temperatura_c - 6)) AS deviation_c
FROM fact_coleta
WHERE temperatura_c NOT BETWEEN 2 AND 6
