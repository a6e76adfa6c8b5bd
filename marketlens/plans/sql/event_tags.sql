-- covering event of each day under every calendar
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
c AS (SELECT DISTINCT calendar FROM event_windows)
SELECT m.series_id, m.obs_date, c.calendar, e.event
FROM m CROSS JOIN c
LEFT JOIN event_windows e ON e.calendar = c.calendar AND m.obs_date BETWEEN e.start_date AND e.end_date
