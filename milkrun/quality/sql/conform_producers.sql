-- Producers with the default state and the listed spelling of their municipality.
WITH listed AS (
    SELECT lower(trim(strip_accents(municipio), ' ')) AS folded, min(municipio) AS name
    FROM ref_municipio
    GROUP BY ALL
)
SELECT
    p.* REPLACE (coalesce(p.estado, 'MG') AS estado),
    CASE
        WHEN exact.municipio IS NOT NULL THEN 'exact'
        WHEN listed.name IS NOT NULL THEN 'folded'
        ELSE 'unknown'
    END AS match_type,
    coalesce(exact.municipio, listed.name) AS listed_municipio
FROM dim_cooperado p
LEFT JOIN ref_municipio exact ON exact.municipio = p.municipio
LEFT JOIN listed ON listed.folded = lower(trim(strip_accents(p.municipio), ' '))
