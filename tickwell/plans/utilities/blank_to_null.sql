-- The profile table with empty strings as NULL.
select nullif(symbol, '') as symbol, nullif(company_name, '') as company_name, price, market_cap, beta, last_dividend,
    nullif(price_range, '') as price_range, change_value, change_percentage, volume, average_volume,
    nullif(currency, '') as currency, nullif(cik, '') as cik, nullif(isin, '') as isin, nullif(cusip, '') as cusip,
    nullif(exchange_full_name, '') as exchange_full_name, nullif(exchange_code, '') as exchange_code,
    nullif(industry, '') as industry, nullif(sector, '') as sector, nullif(ceo, '') as ceo, nullif(website, '') as website,
    nullif(description, '') as description, nullif(country, '') as country, full_time_employees,
    nullif(phone, '') as phone, nullif(address, '') as address, nullif(city, '') as city, nullif(state, '') as state,
    nullif(zip, '') as zip, nullif(image, '') as image, ipo_date, default_image, is_etf, is_actively_trading, is_adr,
    is_fund, load_timestamp
from company_profiles
