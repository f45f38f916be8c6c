-- Bars whose symbol matches no universe symbol exactly.
select p.symbol from price_bars p
where p.symbol is not null and not exists (select 1 from tickers t where t.symbol = p.symbol)
