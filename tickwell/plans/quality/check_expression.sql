-- Bars whose high is below their low (NaN exceeds every number and equals itself).
select * from price_bars
where high_price is not null and low_price is not null
  and not (isnan(high_price) or (not isnan(low_price) and high_price >= low_price))
