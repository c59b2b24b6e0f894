WITH sched AS (
    SELECT p.claim_id, p.payment_no, p.payment_date, l.ultimate_cents, l.adequacy,
           CAST(round(p.weight * 1000000000) AS HUGEINT) AS w
    FROM payment_schedules AS p JOIN claim_lifecycles AS l USING (claim_id)
),
per_claim AS (
    SELECT claim_id, sum(w) AS total_w, max(payment_no) AS last_no, min(payment_no) AS first_no
    FROM sched GROUP BY claim_id
),
floored AS (
    SELECT s.*, c.last_no, c.first_no, (CAST(s.ultimate_cents AS HUGEINT) * s.w) // c.total_w AS fl
    FROM sched AS s JOIN per_claim AS c USING (claim_id)
),
others AS (
    SELECT claim_id, sum(CASE WHEN payment_no <> last_no THEN fl ELSE 0 END) AS others
    FROM floored GROUP BY claim_id
),
allocated AS (
    SELECT f.claim_id, f.payment_no, f.payment_date, f.ultimate_cents, f.adequacy, f.last_no, f.first_no,
           CAST(CASE WHEN f.payment_no = f.last_no THEN f.ultimate_cents - o.others ELSE f.fl END AS BIGINT) AS paid_cents
    FROM floored AS f JOIN others AS o USING (claim_id)
),
running AS (
    SELECT *, sum(paid_cents) OVER (PARTITION BY claim_id ORDER BY payment_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS paid_to_date
    FROM allocated
),
rolled AS (
    SELECT *,
           CAST(round_even(CAST(ultimate_cents AS DOUBLE) * adequacy, 0) AS BIGINT) AS opening,
           CASE WHEN payment_no = last_no THEN CAST(0 AS BIGINT)
                ELSE CAST(round_even(CAST(ultimate_cents - paid_to_date AS DOUBLE)
                     * pow(adequacy, CAST(ultimate_cents - paid_to_date AS DOUBLE) / CAST(greatest(ultimate_cents, 1) AS DOUBLE)), 0) AS BIGINT)
           END AS outstanding,
           CASE WHEN payment_no = first_no
                THEN CAST(round_even(CAST(ultimate_cents AS DOUBLE) * adequacy, 0) AS BIGINT)
                ELSE CAST(round_even(CAST(ultimate_cents - paid_to_date + paid_cents AS DOUBLE)
                     * pow(adequacy, CAST(ultimate_cents - paid_to_date + paid_cents AS DOUBLE) / CAST(greatest(ultimate_cents, 1) AS DOUBLE)), 0) AS BIGINT)
           END AS previous
    FROM running
),
events AS (
    SELECT r.claim_id, 0 AS seq, 'OPEN' AS transaction_type, l.report_date AS transaction_date,
           CAST(0 AS BIGINT) AS paid_cents, r.opening AS reserve_change_cents
    FROM rolled AS r JOIN claim_lifecycles AS l USING (claim_id) WHERE r.payment_no = r.first_no
    UNION ALL
    SELECT claim_id, payment_no, CASE WHEN payment_no = last_no THEN 'CLOSE' ELSE 'PAYMENT' END,
           payment_date, paid_cents, outstanding - previous
    FROM rolled
    UNION ALL
    SELECT r.claim_id, r.last_no + 1, 'REOPEN', o.reopen_date, CAST(0 AS BIGINT),
           CAST(round_even(CAST(o.extra_cents AS DOUBLE) * r.adequacy, 0) AS BIGINT)
    FROM rolled AS r JOIN claim_reopens AS o USING (claim_id) WHERE r.payment_no = r.last_no
    UNION ALL
    SELECT r.claim_id, r.last_no + 2, 'CLOSE', o.reclose_date, o.extra_cents,
           -CAST(round_even(CAST(o.extra_cents AS DOUBLE) * r.adequacy, 0) AS BIGINT)
    FROM rolled AS r JOIN claim_reopens AS o USING (claim_id)
    WHERE r.payment_no = r.last_no AND o.reclose_date IS NOT NULL
),
keyed AS (
    SELECT row_number() OVER (ORDER BY claim_id, seq) AS transaction_id, * FROM events
)
SELECT * FROM events
