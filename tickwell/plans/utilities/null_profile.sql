-- Missing values (NULL, or NaN in double columns) per price-table column.
select * from (values
    ('symbol', (select count(*) from price_bars where symbol is null)),
    ('date', (select count(*) from price_bars where date is null)),
    ('open_price', (select count(*) from price_bars where open_price is null or not isfinite(open_price) and not isinf(open_price))),
    ('high_price', (select count(*) from price_bars where high_price is null or not isfinite(high_price) and not isinf(high_price))),
    ('low_price', (select count(*) from price_bars where low_price is null or not isfinite(low_price) and not isinf(low_price))),
    ('close_price', (select count(*) from price_bars where close_price is null or not isfinite(close_price) and not isinf(close_price))),
    ('volume', (select count(*) from price_bars where volume is null)),
    ('load_timestamp', (select count(*) from price_bars where load_timestamp is null))
) t(column_name, missing)
