-- rows inside each event of the returns calendar, plus the whole history as '-'
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT e.event, m.series_id, m.obs_date, m.price, m.pe, m.pb, m.dividend_yield
FROM m JOIN event_windows e ON e.calendar = 'returns' AND m.obs_date BETWEEN e.start_date AND e.end_date
UNION ALL
SELECT '-' AS event, series_id, obs_date, price, pe, pb, dividend_yield FROM m
