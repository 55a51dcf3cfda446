-- The supplier mart, rebuilt whole with the register as the producer feed leaves it.
WITH fed AS (
    SELECT *
    FROM cooperado_incremento
    WHERE id_cooperado IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_cooperado ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
producers AS (
    SELECT * FROM dim_cooperado ANTI JOIN fed USING (id_cooperado)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_evento, recebido_em) FROM fed
),
silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN producers USING (id_cooperado)
),
deliveries AS (
    SELECT id_cooperado, id_veiculo, data_operacao AS data_recebimento, sum(volume_coletado_l) AS l
    FROM silver
    GROUP BY ALL
),
entries AS (
    SELECT
        *,
        status_lote IS NOT DISTINCT FROM 'Rejeitado' AS rejected,
        count(motivo_rejeicao) OVER (PARTITION BY nome_fazenda, municipio, motivo_rejeicao) AS votes
    FROM deliveries
    LEFT JOIN fact_processamento USING (id_veiculo, data_recebimento)
    JOIN producers USING (id_cooperado)
),
farms AS (
    SELECT
        nome_fazenda,
        municipio,
        count(DISTINCT data_recebimento) AS days,
        sum(l) AS total,
        sum(if(rejected, l, 0)) AS at_risk,
        count(*) FILTER (rejected) AS rejections,
        first(motivo_rejeicao ORDER BY votes DESC, motivo_rejeicao) AS commonest
    FROM entries
    GROUP BY ALL
)
SELECT
    nome_fazenda,
    municipio,
    days AS dias_com_coleta,
    round(total, 2) AS volume_total_lt,
    round(at_risk, 2) AS volume_risco_lt,
    round(at_risk / nullif(total, 0) * 100, 2) AS taxa_risco_pct,
    rejections AS qtd_lotes_rejeitados,
    commonest AS motivo_rejeicao_frequente
FROM farms
