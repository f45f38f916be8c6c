-- Price bars with a NULL close (NaN is a value).
select * from price_bars where close_price is null
