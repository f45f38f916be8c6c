-- Per-symbol row counts of balance sheets and income statements that differ.
with a as (select symbol, count(*) as n from balance_sheets group by symbol),
b as (select symbol, count(*) as n from income_statements group by symbol)
select coalesce(a.symbol, b.symbol) as symbol, coalesce(a.n, 0) as n_a, coalesce(b.n, 0) as n_b,
    abs(coalesce(a.n, 0) - coalesce(b.n, 0)) as diff
from a full join b on a.symbol is not distinct from b.symbol
where coalesce(a.n, 0) <> coalesce(b.n, 0)
