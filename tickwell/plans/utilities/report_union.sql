-- The four report tables one below the other, with the columns of all.
select 'balance_sheets' as table_name, * from balance_sheets
union all by name select 'cash_flows' as table_name, * from cash_flows
union all by name select 'earnings_reports' as table_name, * from earnings_reports
union all by name select 'income_statements' as table_name, * from income_statements
