-- valuation zone holding each day's P/E and yield (edges inclusive)
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT m.series_id, m.obs_date, m.pe, m.dividend_yield, z.zone
FROM m LEFT JOIN valuation_zones z
  ON m.pe BETWEEN z.pe_min AND z.pe_max AND m.dividend_yield BETWEEN z.dy_min AND z.dy_max
