-- Bars whose low price is not strictly positive; NaN passes a lower bound.
select * from price_bars where low_price is not null and not (low_price > 0 or not isfinite(low_price))
