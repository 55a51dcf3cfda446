-- Each producer's chance of spoiling a load, after ten iterations of sharing out blame.
WITH RECURSIVE dated AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao FROM fact_coleta
),
verdicts AS (
    SELECT
        id_veiculo,
        data_recebimento AS data_operacao,
        bool_or(status_lote = 'Rejeitado') AS rejected
    FROM fact_processamento
    WHERE status_lote IN ('Aprovado', 'Rejeitado')
    GROUP BY ALL
),
members AS (
    SELECT DISTINCT id_cooperado, id_veiculo, data_operacao, rejected
    FROM dated
    JOIN verdicts USING (id_veiculo, data_operacao)
    WHERE id_cooperado IS NOT NULL
),
tallies AS (
    SELECT id_cooperado, count(*) AS loads, count(*) FILTER (rejected) AS rejected_loads
    FROM members
    GROUP BY ALL
),
chances AS (
    SELECT id_cooperado, 0 AS iteration, 0.05::DOUBLE AS p FROM tallies
    UNION ALL
    SELECT id_cooperado, iteration + 1, avg(blame)
    FROM (
        SELECT *, if(rejected, p / (1 - product(1 - p) OVER truck_day), 0) AS blame
        FROM chances
        JOIN members USING (id_cooperado)
        WHERE iteration < 10
        WINDOW truck_day AS (PARTITION BY id_veiculo, data_operacao)
    )
    GROUP BY id_cooperado, iteration
)
SELECT id_cooperado, loads, rejected_loads, p AS spoil_probability
FROM tallies
JOIN chances USING (id_cooperado)
WHERE iteration = 10
