-- coupons on every date before the last; the last pays face only when maturity is
-- exactly one step after the previous date, else coupon plus face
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
  SELECT trade_id, CAST(count(*) FILTER (WHERE d < mat) + 1 AS INTEGER), max(mat) FROM s GROUP BY trade_id),
n AS (SELECT trade_id, max(period_no) AS n_flows FROM sched GROUP BY trade_id),
prev AS (SELECT s.trade_id, s.pay_date FROM sched s JOIN n USING (trade_id) WHERE s.period_no = n.n_flows - 1)
SELECT x.trade_id, CAST(x.period_no AS INTEGER) AS period_no, x.pay_date,
       CASE WHEN x.period_no < n.n_flows THEN v.c
            WHEN n.n_flows > 1 AND CAST(p.pay_date + to_months(v.step) AS DATE) = v.maturity_date THEN v.face_value
            ELSE v.c + v.face_value END AS cashflow,
       CASE WHEN x.period_no < n.n_flows THEN 'Coupon'
            WHEN n.n_flows > 1 AND CAST(p.pay_date + to_months(v.step) AS DATE) = v.maturity_date THEN 'Principal'
            ELSE 'Coupon + Principal' END AS label,
       CAST(year(x.pay_date) AS INTEGER) AS year, strftime(x.pay_date, '%Y-%m') AS month
FROM sched x JOIN n USING (trade_id) JOIN v USING (trade_id) LEFT JOIN prev p USING (trade_id)
