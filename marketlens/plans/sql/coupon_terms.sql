-- payments per year, months between payments and coupon per period of valid trades
WITH t AS (SELECT DISTINCT * FROM bond_trades),
f AS (
  SELECT *, CASE lower(trim(frequency))
      WHEN 'annual' THEN 1 WHEN 'semi-annual' THEN 2 WHEN 'quarterly' THEN 4 WHEN 'monthly' THEN 12 END AS fpy
  FROM t)
SELECT trade_id, fpy AS freq_per_year, CAST(12 / fpy AS INTEGER) AS step_months,
       face_value * coupon_rate_pct / 100.0 / fpy AS coupon_amount
FROM f
WHERE fpy IS NOT NULL AND face_value IS NOT NULL AND price IS NOT NULL AND coupon_rate_pct IS NOT NULL
  AND settlement_date IS NOT NULL AND maturity_date IS NOT NULL
