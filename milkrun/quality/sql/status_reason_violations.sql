-- Rejected lots without a reason, and approved lots with one.
SELECT *, 'missing_reason' AS violation
FROM fact_processamento
WHERE status_lote = 'Rejeitado' AND motivo_rejeicao IS NULL
UNION ALL
SELECT *, 'unexpected_reason'
FROM fact_processamento
WHERE status_lote = 'Aprovado' AND motivo_rejeicao IS NOT NULL
