-- Revenue, payments, freight share and instalments of delivered orders.
-- uses: order_facts
SELECT coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(payment_value), 0) AS total_payment,
       100 * coalesce(sum(freight), 0) / nullif(sum(payment_value), 0) AS freight_pct,
       avg(payment_value) AS mean_payment,
       avg(max_installments) AS mean_installments
FROM order_facts
