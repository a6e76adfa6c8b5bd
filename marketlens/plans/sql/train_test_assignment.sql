-- seeded hold-out: ceil(0.2 n) rows per series by a hash of (seed, series, date)
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
u AS (SELECT series_id, obs_date FROM m
      WHERE price IS NOT NULL AND pe IS NOT NULL AND dividend_yield IS NOT NULL AND pb IS NOT NULL)
SELECT series_id, obs_date,
       row_number() OVER (PARTITION BY series_id ORDER BY sha256(concat_ws('|', '42', series_id, CAST(obs_date AS VARCHAR))), obs_date)
         <= ceil(count(*) OVER (PARTITION BY series_id) * 0.2) AS is_test
FROM u
