-- every entry valued at the series' quote, ranked by CAGR (nulls last) then date
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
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
v AS (
  SELECT l.series_id, l.obs_date, l.price, l.behavior, q.current_price, q.as_of,
         CAST(q.as_of - l.obs_date AS INTEGER) AS days
  FROM l LEFT JOIN index_quotes q USING (series_id)),
r AS (
  SELECT *,
    CASE WHEN price <> 0 AND isfinite((current_price - price) / price * 100) THEN (current_price - price) / price * 100 END AS return_pct,
    CASE WHEN price <> 0 AND days <> 0 AND current_price / price >= 0
              AND isfinite((pow(current_price / price, 365.0 / days) - 1) * 100)
         THEN (pow(current_price / price, 365.0 / days) - 1) * 100 END AS cagr_pct
  FROM v),
en AS (
  SELECT e.event, r.* FROM r JOIN event_windows e ON e.calendar = 'returns' AND r.obs_date BETWEEN e.start_date AND e.end_date
  UNION ALL
  SELECT '-' AS event, r.* FROM r)
SELECT series_id, event, behavior, obs_date, price, current_price, days, return_pct, cagr_pct,
       CAST(row_number() OVER (PARTITION BY series_id, event, behavior ORDER BY cagr_pct DESC NULLS LAST, obs_date) AS INTEGER) AS rank
FROM en
