-- Raw earnings rows breaking required-field, unique-key, report-type and company rules.
with e as (select symbol, fiscal_date_ending, report_type, load_timestamp from earnings_reports),
dup as (
    select symbol, fiscal_date_ending, report_type from e
    where symbol is not null and fiscal_date_ending is not null and report_type is not null
    group by all having count(*) > 1
)
select 'not_null' as rule, * from e where symbol is null or fiscal_date_ending is null or report_type is null
union all
select 'unique', e.* from e join dup using (symbol, fiscal_date_ending, report_type)
union all
select 'enum', * from e where report_type not in ('annual', 'quarterly')
union all
select 'foreign_key', * from e
where symbol is not null and not exists (select 1 from company_profiles p where p.symbol = e.symbol)
