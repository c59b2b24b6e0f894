WITH newest AS (
    SELECT 'policies' AS table_name, max(created_at) AS newest FROM policies
    UNION ALL SELECT 'claims', max(created_at) FROM claims
    UNION ALL SELECT 'claim_transactions', max(created_at) FROM claim_transactions
    UNION ALL SELECT 'claims_truth', max(created_at) FROM claims_truth
), aged AS (
    SELECT table_name, newest,
           (epoch_us(TIMESTAMPTZ '2026-01-06 00:00:00+00') - epoch_us(newest)) // 3600000000 AS age_hours
    FROM newest
)
SELECT table_name, newest, CAST(age_hours AS BIGINT) AS age_hours, age_hours > 48 AS is_stale FROM aged
