-- Load days that do not follow the previous distinct load day.
with days as (select distinct cast(load_timestamp as date) as d from price_bars where load_timestamp is not null),
seq as (select d, lag(d) over (order by d) as p from days)
select d as load_day, p as previous from seq where p is not null and d <> p + 1
