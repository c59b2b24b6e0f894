WITH joined AS (
    SELECT l.claim_id, l.settle_date, o.reopen_date, o.reclose_date
    FROM claim_lifecycles AS l LEFT JOIN claim_reopens AS o USING (claim_id)
),
flags AS (
    SELECT *, coalesce(reopen_date <= DATE '2025-12-31', false) AS reopened,
           coalesce(reclose_date <= DATE '2025-12-31', false) AS reclosed
    FROM joined
),
status AS (
    SELECT claim_id,
           CASE WHEN settle_date > DATE '2025-12-31' THEN 'Open'
                WHEN reopened AND NOT reclosed THEN 'Reopened' ELSE 'Closed' END AS claim_status,
           reopened, reclosed, settle_date, reclose_date
    FROM flags
)
SELECT claim_id, claim_status,
       CASE WHEN claim_status = 'Closed' THEN CASE WHEN reopened AND reclosed THEN reclose_date ELSE settle_date END END AS closed_date
FROM status
