-- Symbols of the raw price table by row count.
select symbol as value, count(*) as n, cast(row_number() over (order by count(*) desc, symbol) as integer) as rank
from price_bars where symbol is not null group by symbol
