-- Every day from the first to the last trade date, both included.
select cast(range as date) as date_day
from range((select min(cast(date as date)) from price_bars)::timestamp,
           (select max(cast(date as date)) + 1 from price_bars)::timestamp, interval 1 day)
