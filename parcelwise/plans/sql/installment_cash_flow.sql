-- Every part of every payment, set against each month in which any part falls due.
-- uses: delivered
WITH plans AS (
    SELECT date_trunc('month', order_approved_at)::DATE AS booked_in,
           CASE WHEN payment_installments >= 1 THEN payment_installments ELSE 1 END AS n_parts,
           CASE WHEN isfinite(payment_value) THEN payment_value ELSE 0 END AS value
    FROM delivered JOIN order_payments USING (order_id)
    WHERE order_approved_at IS NOT NULL
), parts AS (
    SELECT booked_in, (booked_in + to_months(unnest(range(n_parts))::INT))::DATE AS due_in, value / n_parts AS amount
    FROM plans
)
SELECT cash_month,
       coalesce(sum(amount) FILTER (booked_in = cash_month), 0) AS booked,
       coalesce(sum(amount) FILTER (due_in = cash_month), 0) AS due,
       coalesce(sum(amount) FILTER (due_in > cash_month), 0) AS outstanding
FROM (SELECT DISTINCT due_in AS cash_month FROM parts) JOIN parts ON cash_month BETWEEN booked_in AND due_in
GROUP BY ALL
