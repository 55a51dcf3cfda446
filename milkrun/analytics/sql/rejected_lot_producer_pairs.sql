-- Pairs of producers who rode together on at least two rejected truck-days.
WITH dated AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao FROM fact_coleta
),
spoiled AS (
    SELECT DISTINCT id_veiculo, data_recebimento AS data_operacao, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
),
rides AS (
    SELECT DISTINCT id_cooperado, id_veiculo, data_operacao, rejected
    FROM dated
    LEFT JOIN spoiled USING (id_veiculo, data_operacao)
),
tallies AS (
    SELECT id_cooperado, count(rejected) AS rejections FROM rides GROUP BY ALL
),
pairs AS (
    SELECT
        a.id_cooperado AS producer_a,
        b.id_cooperado AS producer_b,
        count(*) AS shared_truck_days,
        count(a.rejected) AS shared_rejected
    FROM rides a
    JOIN rides b USING (id_veiculo, data_operacao)
    WHERE a.id_cooperado < b.id_cooperado
    GROUP BY ALL
)
SELECT
    pairs.*,
    a.rejections - shared_rejected AS a_rejected_apart,
    b.rejections - shared_rejected AS b_rejected_apart
FROM pairs
JOIN tallies a ON a.id_cooperado = producer_a
JOIN tallies b ON b.id_cooperado = producer_b
WHERE shared_rejected >= 2
