-- Symbol frequencies of earnings versus balance sheets found on one side only.
with a as (select symbol as value, count(*) as n from earnings_reports group by symbol),
b as (select symbol as value, count(*) as n from balance_sheets group by symbol)
select 'a_only' as side, * from (select * from a except select * from b)
union all
select 'b_only', * from (select * from b except select * from a)
