-- Report keys of balance sheets missing from income statements, and the reverse.
with a as (select symbol, fiscal_date_ending, report_type from balance_sheets),
b as (select symbol, fiscal_date_ending, report_type from income_statements)
select 'a_minus_b' as side, * from (select * from a except select * from b)
union all
select 'b_minus_a', * from (select * from b except select * from a)
