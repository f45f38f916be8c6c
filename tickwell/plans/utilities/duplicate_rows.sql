-- Whole-row copies in the raw price table.
select symbol, date, open_price, high_price, low_price, close_price, volume, load_timestamp,
    count(*) as copies, count(*) - 1 as surplus
from price_bars group by all having count(*) > 1
