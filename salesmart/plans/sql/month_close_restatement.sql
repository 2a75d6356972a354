, months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m FROM sales_valid_priced),
at_close AS (
    SELECT m, order_id, order_line, net_sales FROM (
        SELECT m.m, v.*, ROW_NUMBER() OVER (
            PARTITION BY m.m, order_id, order_line
            ORDER BY _run_date DESC, _ingested_at DESC,
                raw_order_id ASC NULLS LAST, raw_order_line ASC NULLS LAST, raw_order_date ASC NULLS LAST,
                raw_ship_date ASC NULLS LAST, raw_ship_mode ASC NULLS LAST, raw_customer_id ASC NULLS LAST,
                raw_product_id ASC NULLS LAST, raw_region ASC NULLS LAST, raw_quantity ASC NULLS LAST,
                raw_unit_price ASC NULLS LAST, raw_discount ASC NULLS LAST, raw_cogs ASC NULLS LAST) AS rn
        FROM months m JOIN sales_valid_priced v ON v._run_date <= strftime(m.m + INTERVAL 1 MONTH, '%Y%m%d'))
    WHERE rn = 1 AND date_trunc('month', order_date) = m
),
final AS (SELECT date_trunc('month', order_date)::DATE AS m, order_id, order_line, net_sales FROM clean_sales),
both_sides AS (
    SELECT m, a.net_sales AS was, f.net_sales AS is_now
    FROM at_close a FULL JOIN final f USING (m, order_id, order_line)
)
SELECT (YEAR(m) * 100 + MONTH(m))::INTEGER AS yyyymm, COALESCE(SUM(was), 0)::DECIMAL(28,2) AS net_at_close,
    COUNT(*) FILTER (was IS NULL) AS late_lines,
    COALESCE(SUM(is_now) FILTER (was IS NULL), 0)::DECIMAL(28,2) AS late_net,
    COUNT(*) FILTER (was IS NOT NULL AND was IS DISTINCT FROM is_now) AS corrected_lines,
    COALESCE(SUM(COALESCE(is_now, 0) - was) FILTER (was IS NOT NULL), 0)::DECIMAL(28,2) AS corrected_net,
    COALESCE(SUM(is_now), 0)::DECIMAL(28,2) AS net_final
FROM both_sides GROUP BY m
