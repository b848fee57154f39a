SELECT order_id, arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
       max(payment_installments)::BIGINT AS payment_installments, sum(payment_value)::DECIMAL(28,2) AS payment_value,
       count(DISTINCT payment_sequential)::BIGINT AS payment_methods_count
FROM order_payments GROUP BY order_id
