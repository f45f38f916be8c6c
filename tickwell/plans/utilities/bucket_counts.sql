-- Surprise percentages over ten buckets between -50 and 50, with under- and overflow.
with e as (
    select case when isfinite(surprise_percentage) or isinf(surprise_percentage) then surprise_percentage end as x
    from earnings_reports
    qualify row_number() over (partition by symbol, fiscal_date_ending, report_type order by load_timestamp desc) = 1
)
select case when x < -50 then 0 when x >= 50 then 11 else cast(floor((x + 50) / 100 * 10) as integer) + 1 end as bucket,
    count(*) as n
from e where x is not null group by 1
