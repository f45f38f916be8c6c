-- Staged earnings: newest load per raw report key, typed.
with latest as (
    select * from earnings_reports
    qualify row_number() over (
        partition by symbol, fiscal_date_ending, report_type order by load_timestamp desc) = 1
)
select
    md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(cast(fiscal_date_ending as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(report_type, '_dbt_utils_surrogate_key_null_')) as earnings_id,
    left(trim(symbol), 50) as symbol,
    trim(report_type) as report_type,
    cast(fiscal_date_ending as date) as fiscal_date_ending,
    case when regexp_full_match(reported_date, '\d{4}-\d{2}-\d{2}')
         then try_strptime(reported_date, '%Y-%m-%d')::date end as reported_date,
    case when isfinite(reported_eps) or isinf(reported_eps) then reported_eps end as reported_eps,
    case when isfinite(estimated_eps) or isinf(estimated_eps) then estimated_eps end as estimated_eps,
    case when isfinite(surprise) or isinf(surprise) then surprise end as surprise,
    case when isfinite(surprise_percentage) or isinf(surprise_percentage) then surprise_percentage end as surprise_percentage,
    left(report_time, 10) as report_time,
    load_timestamp as source_load_timestamp
from latest
