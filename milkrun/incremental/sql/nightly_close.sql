-- For each day on which a feed received rows, the figures of a warehouse rebuilt as of that day.
WITH days AS (
    SELECT recebido_em::DATE AS close_day, count(*) FILTER (nameless) AS set_aside
    FROM (
        SELECT recebido_em, id_cooperado IS NULL AS nameless FROM cooperado_incremento
        UNION ALL SELECT recebido_em, id_coleta IS NULL FROM coleta_incremento
        UNION ALL SELECT recebido_em, id_lote_recebimento IS NULL FROM processamento_incremento
    )
    GROUP BY ALL
),
fed_producers AS (
    SELECT * EXCLUDE (id_evento, recebido_em, set_aside)
    FROM days JOIN cooperado_incremento ON recebido_em::DATE <= close_day
    WHERE id_cooperado IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY close_day, id_cooperado ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
all_producers AS (
    SELECT * EXCLUDE (set_aside)
    FROM (FROM days, dim_cooperado) ANTI JOIN fed_producers USING (close_day, id_cooperado)
    UNION ALL BY NAME
    FROM fed_producers
),
fed_pickups AS (
    SELECT * EXCLUDE (id_evento, recebido_em, set_aside)
    FROM days JOIN coleta_incremento ON recebido_em::DATE <= close_day
    WHERE id_coleta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY close_day, id_coleta ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
all_pickups AS (
    SELECT * EXCLUDE (set_aside)
    FROM (FROM days, fact_coleta) ANTI JOIN fed_pickups USING (close_day, id_coleta)
    UNION ALL BY NAME
    FROM fed_pickups
),
fed_lots AS (
    SELECT * EXCLUDE (id_evento, recebido_em, set_aside)
    FROM days JOIN processamento_incremento ON recebido_em::DATE <= close_day
    WHERE id_lote_recebimento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY close_day, id_lote_recebimento ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
all_lots AS (
    SELECT * EXCLUDE (set_aside)
    FROM (FROM days, fact_processamento) ANTI JOIN fed_lots USING (close_day, id_lote_recebimento)
    UNION ALL BY NAME
    FROM fed_lots
),
silver AS (
    SELECT all_pickups.*, data_hora_coleta::DATE AS data_recebimento
    FROM all_pickups JOIN all_producers USING (close_day, id_cooperado)
),
deliveries AS (
    SELECT close_day, id_cooperado, id_veiculo, data_recebimento, sum(volume_coletado_l) AS l
    FROM silver
    GROUP BY ALL
),
farms AS (
    SELECT
        close_day,
        round(sum(l), 2) AS total,
        round(sum(if(status_lote = 'Rejeitado', l, 0)), 2) AS at_risk,
        count(*) FILTER (status_lote = 'Rejeitado') AS rejections
    FROM deliveries
    LEFT JOIN all_lots USING (close_day, id_veiculo, data_recebimento)
    JOIN all_producers USING (close_day, id_cooperado)
    GROUP BY close_day, nome_fazenda, municipio
),
fleet AS (
    SELECT close_day, count(id_coleta) AS stops, count(DISTINCT data_recebimento) AS driven
    FROM silver JOIN dim_veiculo USING (id_veiculo)
    GROUP BY close_day, placa, capacidade_carga_l, custo_fixo_km
)
SELECT
    d.*,
    (SELECT count(*) FROM all_producers WHERE close_day = d.close_day) AS producers,
    (SELECT count(*) FROM all_pickups WHERE close_day = d.close_day) AS raw_pickups,
    (SELECT count(*) FROM silver WHERE close_day = d.close_day) AS silver_pickups,
    (SELECT count(*) FROM all_lots WHERE close_day = d.close_day) AS lots,
    (SELECT count(*) FROM farms WHERE close_day = d.close_day) AS supplier_rows,
    (SELECT count(*) FROM fleet WHERE close_day = d.close_day) AS fleet_rows,
    (SELECT coalesce(sum(total), 0) FROM farms WHERE close_day = d.close_day) AS litres,
    (SELECT coalesce(sum(at_risk), 0) FROM farms WHERE close_day = d.close_day) AS risk_litres,
    (SELECT coalesce(sum(rejections), 0) FROM farms WHERE close_day = d.close_day)::BIGINT
        AS rejected_entries,
    (SELECT coalesce(sum(stops), 0) FROM fleet WHERE close_day = d.close_day)::BIGINT
        AS fleet_stops,
    (SELECT coalesce(sum(driven), 0) FROM fleet WHERE close_day = d.close_day)::BIGINT
        AS fleet_days
FROM days d
