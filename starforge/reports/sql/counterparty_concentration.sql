WITH buyers AS (
    SELECT
        currency_id,
        counterparty_id,
        coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
    FROM sales_order WHERE currency_id IS NOT NULL AND counterparty_id IS NOT NULL
    GROUP BY 1, 2 HAVING revenue > 0
)
SELECT
    *,
    row_number() OVER ranked AS position,
    revenue::DOUBLE / sum(revenue) OVER whole AS share,
    (sum(revenue) OVER ranked)::DOUBLE / sum(revenue) OVER whole AS cumulative_share
FROM buyers
WINDOW
    whole AS (PARTITION BY currency_id),
    ranked AS (PARTITION BY currency_id ORDER BY revenue DESC, counterparty_id)
