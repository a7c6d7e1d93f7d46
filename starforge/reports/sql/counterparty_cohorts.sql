WITH activity AS (
    SELECT DISTINCT
        counterparty_id,
        date_trunc('month', min(created_at) OVER (PARTITION BY counterparty_id))::DATE
            AS cohort_month,
        date_diff('month', cohort_month, created_at::DATE) AS months_since,
        created_at::DATE AS ordered_on
    FROM sales_order WHERE counterparty_id IS NOT NULL AND created_at IS NOT NULL
), grid AS (
    SELECT
        cohort_month,
        count(DISTINCT counterparty_id) AS cohort_size,
        unnest(generate_series(
            0, date_diff('month', cohort_month, (SELECT max(ordered_on) FROM activity))
        )) AS months_since
    FROM activity GROUP BY 1
)
SELECT
    cohort_month,
    months_since::INT AS months_since,
    cohort_size,
    count(DISTINCT counterparty_id) AS active_buyers,
    active_buyers / cohort_size AS retention
FROM grid LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY 1, 2, 3
