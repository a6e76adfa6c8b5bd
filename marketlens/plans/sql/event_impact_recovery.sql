-- fall of each series in each event from its last price before, and the first day back at that price
WITH m AS (SELECT DISTINCT series_id, obs_date, price FROM index_daily WHERE price > 0),
e AS (SELECT DISTINCT calendar, event, start_date, end_date FROM event_windows),
b AS (
  SELECT series_id, calendar, event, obs_date AS base_date, price AS base_price FROM m JOIN e ON obs_date < start_date
  QUALIFY row_number() OVER (PARTITION BY series_id, calendar, event ORDER BY obs_date DESC) = 1),
t AS (
  SELECT series_id, calendar, event, obs_date AS trough_date, price AS trough_price FROM m JOIN e ON obs_date BETWEEN start_date AND end_date
  QUALIFY row_number() OVER (PARTITION BY series_id, calendar, event ORDER BY price, obs_date) = 1),
i AS (SELECT * FROM b JOIN t USING (series_id, calendar, event)),
r AS (
  SELECT i.*, (SELECT min(m.obs_date) FROM m WHERE m.series_id = i.series_id AND m.obs_date >= i.trough_date AND m.price >= i.base_price) AS recovery_date
  FROM i)
SELECT series_id, calendar, event, base_date, base_price, trough_date, trough_price,
  100 * (trough_price / base_price - 1) AS fall_pct, recovery_date, (recovery_date - base_date)::INTEGER AS recovery_days
FROM r
