-- Litres collected and at risk per month, state and municipality, with subtotals.
WITH dated AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao FROM fact_coleta
),
spoiled AS (
    SELECT DISTINCT id_veiculo, data_recebimento AS data_operacao, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
),
placed AS (
    SELECT
        * REPLACE (coalesce(estado, 'MG') AS estado),
        date_trunc('month', data_operacao)::DATE AS month_start
    FROM dated
    JOIN dim_cooperado USING (id_cooperado)
    LEFT JOIN spoiled USING (id_veiculo, data_operacao)
    WHERE data_operacao IS NOT NULL AND volume_coletado_l IS NOT NULL
)
SELECT
    CASE grouping(month_start, estado, municipio)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start,
    estado,
    municipio,
    count(DISTINCT id_cooperado) AS producers,
    sum(volume_coletado_l) AS litres,
    sum(if(rejected, volume_coletado_l, 0)) AS risk_litres,
    100 * risk_litres / nullif(litres, 0) AS risk_pct
FROM placed
GROUP BY ROLLUP (month_start, estado, municipio)
HAVING count(*) > 0
