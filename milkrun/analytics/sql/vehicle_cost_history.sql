-- The periods in which a truck was listed at one cost per km.
WITH copies AS (
    SELECT data_snapshot, row_number() OVER (ORDER BY data_snapshot) AS copy_no
    FROM veiculo_snapshot
    GROUP BY data_snapshot
),
costs AS (
    SELECT id_veiculo, copy_no, max(custo_fixo_km) AS cost
    FROM veiculo_snapshot
    JOIN copies USING (data_snapshot)
    WHERE id_veiculo IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, copy_no - row_number() OVER (PARTITION BY id_veiculo, cost ORDER BY copy_no) AS run
    FROM costs
),
runs AS (
    SELECT id_veiculo, cost, run, min(copy_no) AS first_copy, max(copy_no) AS last_copy
    FROM islands
    GROUP BY ALL
)
SELECT
    id_veiculo,
    opening.data_snapshot AS valid_from,
    closing.data_snapshot AS valid_to,
    cost AS custo_fixo_km,
    valid_to IS NULL AS is_current
FROM runs
JOIN copies opening ON opening.copy_no = first_copy
LEFT JOIN copies closing ON closing.copy_no = last_copy + 1
