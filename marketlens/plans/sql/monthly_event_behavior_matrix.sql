-- monthly label counts tagged with the monthly calendar's event of the month's first day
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
mm AS (
  SELECT series_id, strftime(obs_date, '%Y-%m') AS month,
         count(*) FILTER (WHERE behavior = 'Growth Dominant') AS growth_dominant,
         count(*) FILTER (WHERE behavior = 'Speculative Caution') AS speculative_caution,
         count(*) FILTER (WHERE behavior = 'Uncertain Outlook') AS uncertain_outlook,
         count(*) FILTER (WHERE behavior = 'Defensive Play') AS defensive_play,
         count(*) FILTER (WHERE behavior = 'Mixed Signal') AS mixed_signal
  FROM l GROUP BY 1, 2)
SELECT mm.series_id, mm.month, e.event, growth_dominant, speculative_caution, uncertain_outlook, defensive_play, mixed_signal
FROM mm LEFT JOIN event_windows e
  ON e.calendar = 'monthly' AND CAST(mm.month || '-01' AS DATE) BETWEEN e.start_date AND e.end_date
