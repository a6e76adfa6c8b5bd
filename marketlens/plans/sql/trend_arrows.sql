-- arrow of the P/E and yield change; flat, missing and first rows point down
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date,
       CASE WHEN coalesce(pe - lag(pe) OVER w > 0, false) THEN '↑' ELSE '↓' END AS pe_arrow,
       CASE WHEN coalesce(dividend_yield - lag(dividend_yield) OVER w > 0, false) THEN '↑' ELSE '↓' END AS dividend_yield_arrow
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
