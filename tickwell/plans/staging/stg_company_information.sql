-- Staged current company profile per raw symbol.
with latest as (
    select * from company_profiles
    qualify row_number() over (partition by symbol order by load_timestamp desc) = 1
)
select
    md5(symbol) as company_info_id,
    left(trim(symbol), 50) as symbol,
    left(trim(coalesce(company_name, 'Unknown')), 255) as company_name,
    left(trim(cik), 20) as cik_code,
    left(trim(isin), 20) as isin_code,
    left(trim(cusip), 20) as cusip_code,
    left(trim(coalesce(exchange_full_name, 'Unknown')), 255) as exchange_full_name,
    left(trim(coalesce(exchange_code, 'Unknown')), 50) as exchange_code,
    left(trim(coalesce(industry, 'Unknown')), 100) as industry,
    left(trim(coalesce(sector, 'Unknown')), 100) as sector,
    try_cast(cast(case when isfinite(price) then price end as varchar) as decimal(18,4)) as current_price,
    try_cast(cast(case when isfinite(market_cap) then market_cap end as varchar) as decimal(24,2)) as market_cap,
    try_cast(cast(case when isfinite(beta) then beta end as varchar) as decimal(10,4)) as beta,
    try_cast(cast(case when isfinite(last_dividend) then last_dividend end as varchar) as decimal(18,4)) as last_dividend,
    try_cast(cast(case when isfinite(change_value) then change_value end as varchar) as decimal(18,4)) as change_value,
    try_cast(cast(case when isfinite(change_percentage) then change_percentage end as varchar) as decimal(10,4)) as change_percentage,
    cast(round_even(case when isfinite(volume) or isinf(volume) then volume end, 0) as bigint) as volume,
    cast(round_even(case when isfinite(average_volume) or isinf(average_volume) then average_volume end, 0) as bigint) as average_volume,
    left(trim(price_range), 100) as price_range,
    left(trim(currency), 10) as currency,
    trim(coalesce(ceo, 'Unknown')) as ceo,
    trim(website) as website,
    trim(description) as description,
    trim(coalesce(country, 'Unknown')) as country,
    cast(round_even(case when isfinite(full_time_employees) or isinf(full_time_employees) then full_time_employees end, 0) as bigint) as full_time_employees,
    trim(phone) as phone,
    trim(address) as address,
    trim(coalesce(city, 'Unknown')) as city,
    trim(coalesce(state, 'Unknown')) as state,
    trim(zip) as zip_code,
    image as image_url,
    cast(ipo_date as date) as ipo_date,
    default_image, is_etf, is_actively_trading, is_adr, is_fund,
    load_timestamp as source_load_timestamp
from latest
