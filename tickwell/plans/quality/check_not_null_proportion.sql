-- Symbols whose market cap is less than 99% filled.
select symbol, count(market_cap) / count(*) as proportion from market_caps group by symbol
having count(market_cap) / count(*) < 0.99 or count(market_cap) / count(*) > 1
