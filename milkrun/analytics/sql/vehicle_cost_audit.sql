-- Trucks added, removed or repriced between each copy of the register and the one before.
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
earlier AS (
    SELECT id_veiculo, copy_no + 1 AS copy_no, cost FROM costs
)
SELECT
    data_snapshot,
    id_veiculo,
    CASE
        WHEN earlier.id_veiculo IS NULL THEN 'added'
        WHEN costs.id_veiculo IS NULL THEN 'removed'
        WHEN earlier.cost IS DISTINCT FROM costs.cost THEN 'changed'
    END AS change_type,
    earlier.cost AS old_cost,
    costs.cost AS new_cost
FROM earlier
FULL JOIN costs USING (id_veiculo, copy_no)
JOIN copies USING (copy_no)
WHERE copy_no > 1 AND change_type IS NOT NULL
