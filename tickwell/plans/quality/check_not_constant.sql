-- Symbols whose non-NULL sector is a single value across all profile loads.
select symbol, min(sector) as value from company_profiles group by symbol having count(distinct sector) = 1
