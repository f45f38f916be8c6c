-- Universe symbols listed more than once.
select symbol as value, count(*) as n from tickers where symbol is not null group by symbol having count(*) > 1
