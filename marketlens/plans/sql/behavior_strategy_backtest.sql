-- holding an index only after days with one behavior label: growth, yearly growth and worst fall
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, dividend_yield FROM index_daily),
d AS (
  SELECT *, row_number() OVER w AS rn,
    CASE WHEN price > lag(price) OVER w THEN 'up' WHEN price < lag(price) OVER w THEN 'down' ELSE 'neutral' END AS p,
    CASE WHEN pe > lag(pe) OVER w THEN 'up' WHEN pe < lag(pe) OVER w THEN 'down' ELSE 'neutral' END AS e,
    CASE WHEN dividend_yield > lag(dividend_yield) OVER w THEN 'up' WHEN dividend_yield < lag(dividend_yield) OVER w THEN 'down' ELSE 'neutral' END AS y
  FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)),
l AS (
  SELECT *, CASE WHEN rn = 1 THEN '-'
    WHEN p = 'up' AND e = 'up' AND y = 'down' THEN 'Growth Dominant'
    WHEN p = 'up' AND e = 'down' AND y = 'up' THEN 'Speculative Caution'
    WHEN p = 'down' AND e = 'up' AND y = 'down' THEN 'Uncertain Outlook'
    WHEN p = 'down' AND e = 'down' AND y = 'up' THEN 'Defensive Play'
    ELSE 'Mixed Signal' END AS behavior
  FROM d),
steps AS (
  SELECT series_id, obs_date, behavior,
    lead(obs_date) OVER w - obs_date AS days, lead(price) OVER w / price AS growth
  FROM l WHERE price > 0 WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)),
held AS (SELECT *, product(growth) OVER (PARTITION BY series_id, behavior ORDER BY obs_date) AS worth FROM steps WHERE growth IS NOT NULL),
falls AS (
  SELECT *, 1 - worth / greatest(1, max(worth) OVER (PARTITION BY series_id, behavior ORDER BY obs_date)) AS fall FROM held),
sums AS (
  SELECT series_id, behavior, count(*) AS n, sum(days) AS days, product(growth) AS growth, max(fall) AS fall
  FROM falls GROUP BY ALL),
whole AS (SELECT series_id, product(growth) AS growth FROM held GROUP BY ALL),
labels AS (SELECT unnest(['Growth Dominant', 'Speculative Caution', 'Uncertain Outlook', 'Defensive Play', 'Mixed Signal', '-']) AS behavior)
SELECT w.series_id, b.behavior, coalesce(s.n, 0) AS n_steps, coalesce(s.days, 0)::BIGINT AS days_held,
  100 * (coalesce(s.growth, 1) - 1) AS return_pct,
  100 * (power(s.growth, 365.0 / s.days) - 1) AS cagr_pct,
  100 * coalesce(s.fall, 0) AS max_drawdown_pct,
  100 * (w.growth - 1) AS buy_hold_return_pct
FROM whole w CROSS JOIN labels b LEFT JOIN sums s ON s.series_id = w.series_id AND s.behavior = b.behavior
