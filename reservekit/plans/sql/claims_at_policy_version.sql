WITH current_policies AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) AS rn FROM policies
    ) WHERE rn = 1
),
updates AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM policy_updates) WHERE rn = 1
),
items AS (
    SELECT policy_id, created_at AS ts, 0 AS prio, CAST(NULL AS BIGINT) AS update_id,
           line_of_business, state, CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium
    FROM current_policies
    UNION ALL
    SELECT policy_id, updated_at, 1, update_id, line_of_business, state, CAST(annual_premium AS DECIMAL(18,2))
    FROM updates WHERE policy_id IN (SELECT policy_id FROM current_policies)
),
flagged AS (
    SELECT *,
           row_number() OVER w = 1
           OR line_of_business IS DISTINCT FROM lag(line_of_business) OVER w
           OR state IS DISTINCT FROM lag(state) OVER w
           OR annual_premium IS DISTINCT FROM lag(annual_premium) OVER w AS opens
    FROM items
    WINDOW w AS (PARTITION BY policy_id ORDER BY ts, prio, update_id NULLS FIRST)
),
versions AS (SELECT * FROM flagged WHERE opens),
history AS (
    SELECT policy_id, CAST(row_number() OVER v AS INTEGER) AS version, ts AS valid_from, line_of_business, state, annual_premium
    FROM versions
    WINDOW v AS (PARTITION BY policy_id ORDER BY ts, prio, update_id NULLS FIRST)
),
claim AS (SELECT DISTINCT claim_id, policy_id, accident_date FROM claims),
in_force AS (
    SELECT c.claim_id, max_by(h, h.version) AS h
    FROM claim AS c JOIN history AS h USING (policy_id)
    WHERE h.valid_from < (CAST(c.accident_date AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
    GROUP BY c.claim_id
)
SELECT c.claim_id, c.policy_id, c.accident_date, h.version AS policy_version, h.line_of_business AS policy_line,
       h.state AS policy_state, h.annual_premium AS annual_premium
FROM claim AS c LEFT JOIN in_force USING (claim_id)
