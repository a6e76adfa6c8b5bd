-- trailing 5- and 10-row mean of price, only over full windows of present prices
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date,
       CASE WHEN count(price) OVER w5 = 5 THEN avg(price) OVER w5 END AS ma_short,
       CASE WHEN count(price) OVER w10 = 10 THEN avg(price) OVER w10 END AS ma_long
FROM m WINDOW w5 AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
              w10 AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
