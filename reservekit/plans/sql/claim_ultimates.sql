SELECT l.claim_id, l.policy_id, l.accident_date, l.report_date,
       CAST(year(l.accident_date) AS INTEGER) AS accident_year, l.line_of_business,
       l.report_date <= DATE '2025-12-31' AS is_reported,
       CAST((l.ultimate_cents + coalesce(o.extra_cents, 0)) / 100 AS DECIMAL(18,2)) AS ultimate_loss
FROM claim_lifecycles AS l LEFT JOIN claim_reopens AS o USING (claim_id)
