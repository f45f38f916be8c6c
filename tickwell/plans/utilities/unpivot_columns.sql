-- Profile flags as (field_name, value) rows, NULLs kept.
select symbol, load_timestamp, f.field_name, f.value from company_profiles,
lateral (values ('default_image', cast(default_image as varchar)), ('is_etf', cast(is_etf as varchar)),
    ('is_actively_trading', cast(is_actively_trading as varchar)), ('is_adr', cast(is_adr as varchar)),
    ('is_fund', cast(is_fund as varchar))) f(field_name, value)
