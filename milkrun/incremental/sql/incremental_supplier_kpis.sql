-- The supplier mart, rebuilt whole from the pickups and lots as the feeds leave them.
WITH fed_pickups AS (
    SELECT *
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_coleta ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
pickups AS (
    SELECT * FROM fact_coleta ANTI JOIN fed_pickups USING (id_coleta)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_evento, recebido_em) FROM fed_pickups
),
fed_lots AS (
    SELECT *
    FROM processamento_incremento
    WHERE id_lote_recebimento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_lote_recebimento ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
lots AS (
    SELECT * FROM fact_processamento ANTI JOIN fed_lots USING (id_lote_recebimento)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_evento, recebido_em) FROM fed_lots
),
silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM pickups AS pickup
    JOIN dim_cooperado USING (id_cooperado)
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
    LEFT JOIN lots USING (id_veiculo, data_recebimento)
    JOIN dim_cooperado USING (id_cooperado)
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
