-- days of each strict label inside each returns-calendar event and the whole history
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
  FROM d)
SELECT l.series_id, e.event, l.obs_date, l.behavior, l.price
FROM l JOIN event_windows e ON e.calendar = 'returns' AND l.obs_date BETWEEN e.start_date AND e.end_date
UNION ALL
SELECT series_id, '-' AS event, obs_date, behavior, price FROM l
