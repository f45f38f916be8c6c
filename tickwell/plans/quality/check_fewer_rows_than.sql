-- Symbols with at least as many earnings rows as market-cap rows.
with a as (select symbol, count(*) as n from earnings_reports group by symbol),
b as (select symbol, count(*) as n from market_caps group by symbol)
select coalesce(a.symbol, b.symbol) as symbol, coalesce(a.n, 0) as n_model, coalesce(b.n, 0) as n_compare,
    coalesce(a.n, 0) - coalesce(b.n, 0) + 1 as excess
from a full join b on a.symbol is not distinct from b.symbol
where coalesce(a.n, 0) >= coalesce(b.n, 0)
