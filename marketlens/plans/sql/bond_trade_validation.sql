-- one row per ticket: status and canonical frequency
WITH t AS (SELECT DISTINCT * FROM bond_trades),
f AS (
  SELECT *, CASE lower(trim(frequency))
      WHEN 'annual' THEN 'Annual' WHEN 'semi-annual' THEN 'Semi-Annual'
      WHEN 'quarterly' THEN 'Quarterly' WHEN 'monthly' THEN 'Monthly' END AS freq
  FROM t)
SELECT trade_id,
       CASE WHEN face_value IS NULL OR price IS NULL OR coupon_rate_pct IS NULL
                 OR settlement_date IS NULL OR maturity_date IS NULL THEN 'missing_term'
            WHEN freq IS NULL THEN 'bad_frequency' ELSE 'valid' END AS status,
       freq AS frequency
FROM f
