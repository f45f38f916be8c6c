-- Total debt, net debt and debt to equity with NULL as zero and a guarded division.
with bs as (
    select *,
        md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(cast(fiscal_date_ending as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(report_type, '_dbt_utils_surrogate_key_null_')) as balance_sheet_id
    from balance_sheets
    qualify row_number() over (partition by symbol, fiscal_date_ending, report_type order by load_timestamp desc) = 1
),
w as (
    select balance_sheet_id,
        coalesce(cast(round_even(case when isfinite(short_term_debt) then short_term_debt end, 0) as bigint), 0)
      + coalesce(cast(round_even(case when isfinite(long_term_debt) then long_term_debt end, 0) as bigint), 0) as total_debt,
        cast(round_even(case when isfinite(cash_and_short_term_investments) then cash_and_short_term_investments end, 0) as bigint) as cash,
        cast(round_even(case when isfinite(total_shareholder_equity) then total_shareholder_equity end, 0) as bigint) as equity
    from bs
)
select balance_sheet_id, total_debt, total_debt - coalesce(cash, 0) as net_debt,
    case when equity <> 0 then cast(total_debt as double) / equity end as debt_to_equity
from w
