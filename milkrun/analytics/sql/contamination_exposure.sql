-- Per week, the least number of shared trucks from a contaminated lot to each producer.
-- Each step carries along the trucks reached so far, and a week ends when it reaches no new one.
WITH RECURSIVE touches AS (
    SELECT DISTINCT
        date_trunc('week', data_hora_coleta)::DATE AS week_start, id_cooperado, id_veiculo
    FROM fact_coleta
    WHERE id_cooperado IS NOT NULL AND id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT week_start, a.id_veiculo, b.id_veiculo AS other
    FROM touches a
    JOIN touches b USING (week_start, id_cooperado)
),
search (week_start, id_veiculo, hops, reached) AS (
    SELECT DISTINCT date_trunc('week', data_recebimento)::DATE, id_veiculo, 1, 0::BIGINT
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado' AND motivo_rejeicao = 'Contaminação'
    UNION ALL
    SELECT week_start, other, hops + 1, count(*) OVER (PARTITION BY week_start) AS now_reached
    FROM search
    JOIN neighbours USING (week_start, id_veiculo)
    GROUP BY week_start, other, hops, reached
    QUALIFY now_reached > reached
)
SELECT week_start, id_cooperado, min(hops) AS hops
FROM search
JOIN touches USING (week_start, id_veiculo)
GROUP BY ALL
