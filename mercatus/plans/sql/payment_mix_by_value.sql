WITH o AS (SELECT DISTINCT order_id FROM market_orders),
pt AS (SELECT order_id, arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
              sum(payment_value)::DOUBLE AS v FROM order_payments GROUP BY 1),
t AS (SELECT pt.* FROM pt JOIN o USING (order_id)),
q AS (SELECT quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75 FROM t),
b AS (SELECT 'high' AS band, q75 AS threshold, payment_type FROM t, q WHERE v > q75
      UNION ALL SELECT 'low', q25, payment_type FROM t, q WHERE v <= q25)
SELECT band, any_value(threshold) AS threshold, count(*)::BIGINT AS orders,
       100.0 * count(*) FILTER (WHERE payment_type = 'credit_card') / count(*) AS card_pct,
       100.0 * count(*) FILTER (WHERE payment_type = 'boleto') / count(*) AS boleto_pct
FROM b GROUP BY band
