-- Symbols whose newest bar day is older than a week before the newest load run.
with last_run as (select max(load_timestamp) as t from price_bars)
select symbol, max(cast(date as date)) as newest from price_bars group by symbol
having max(cast(date as date)) is null
    or max(cast(date as date)) < (select cast(t - interval 7 day as date) from last_run)
