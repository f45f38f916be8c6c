-- Placeholder report dates that occur.
select distinct reported_date as value from earnings_reports where reported_date in ('None', '', 'nan')
