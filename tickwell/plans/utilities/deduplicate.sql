-- The latest load of each income-statement report.
select * from income_statements
qualify row_number() over (partition by symbol, fiscal_date_ending, report_type order by load_timestamp desc) = 1
