WITH o AS (SELECT DISTINCT order_id FROM market_orders),
pt AS (SELECT order_id, arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
              max(payment_installments) AS inst, sum(payment_value) AS v FROM order_payments GROUP BY 1),
t AS (SELECT pt.* FROM pt JOIN o USING (order_id) WHERE payment_type = 'credit_card')
SELECT count(*)::BIGINT AS card_orders, avg(inst)::DOUBLE AS mean_installments,
       100.0 * sum(CASE WHEN inst >= 6 THEN v ELSE 0 END)::DOUBLE / sum(v)::DOUBLE AS share_6plus_pct
FROM t
