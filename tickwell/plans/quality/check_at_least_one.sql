-- Symbols whose estimated EPS is never present (NaN counts as present).
select symbol, count(*) as n_rows from earnings_reports group by symbol having count(estimated_eps) = 0
