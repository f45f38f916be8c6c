-- Raw earnings report keys in more than one row (NULLs grouped together).
select symbol, fiscal_date_ending, report_type, count(*) as n from earnings_reports
group by symbol, fiscal_date_ending, report_type having count(*) > 1
