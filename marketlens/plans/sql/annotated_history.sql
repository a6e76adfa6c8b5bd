-- price history with arrows and the binary label (ratios as delivered)
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
d AS (
  SELECT *,
    CASE WHEN coalesce(price - lag(price) OVER w > 0, false) THEN 'up' ELSE 'down' END AS p,
    CASE WHEN coalesce(pe - lag(pe) OVER w > 0, false) THEN 'up' ELSE 'down' END AS e,
    CASE WHEN coalesce(dividend_yield - lag(dividend_yield) OVER w > 0, false) THEN 'up' ELSE 'down' END AS y
  FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date))
SELECT series_id, obs_date, price, pe, dividend_yield,
       CASE WHEN e = 'up' THEN '↑' ELSE '↓' END AS pe_arrow,
       CASE WHEN y = 'up' THEN '↑' ELSE '↓' END AS dividend_yield_arrow,
       CASE WHEN p = 'up' AND e = 'up' AND y = 'down' THEN 'Growth Dominant'
            WHEN p = 'up' AND e = 'down' AND y = 'up' THEN 'Speculative Caution'
            WHEN p = 'down' AND e = 'up' AND y = 'down' THEN 'Uncertain Outlook'
            WHEN p = 'down' AND e = 'down' AND y = 'up' THEN 'Defensive Play'
            ELSE 'Mixed Signal' END AS behavior
FROM d
