-- payment dates stepping from settlement by whole months, each from the previous date
-- (the month-end clamp therefore sticks), kept while before maturity, then maturity
WITH RECURSIVE t AS (
  SELECT *, CASE lower(trim(frequency))
      WHEN 'annual' THEN 1 WHEN 'semi-annual' THEN 2 WHEN 'quarterly' THEN 4 WHEN 'monthly' THEN 12 END AS fpy
  FROM (SELECT DISTINCT * FROM bond_trades)),
v AS (
  SELECT trade_id, face_value, coupon_rate_pct, settlement_date, maturity_date, fpy, CAST(12 / fpy AS INTEGER) AS step,
         face_value * coupon_rate_pct / 100.0 / fpy AS c
  FROM t
  WHERE fpy IS NOT NULL AND face_value IS NOT NULL AND price IS NOT NULL AND coupon_rate_pct IS NOT NULL
    AND settlement_date IS NOT NULL AND maturity_date IS NOT NULL),
s AS (
  SELECT trade_id, 1 AS k, CAST(settlement_date + to_months(step) AS DATE) AS d, maturity_date AS mat, step FROM v
  UNION ALL
  SELECT trade_id, k + 1, CAST(d + to_months(step) AS DATE), mat, step FROM s WHERE d < mat),
sched AS (
  SELECT trade_id, k AS period_no, d AS pay_date FROM s WHERE d < mat
  UNION ALL
  SELECT trade_id, CAST(count(*) FILTER (WHERE d < mat) + 1 AS INTEGER), max(mat) FROM s GROUP BY trade_id)
SELECT trade_id, CAST(period_no AS INTEGER) AS period_no, pay_date FROM sched
