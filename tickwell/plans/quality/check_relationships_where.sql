-- Quarterly earnings whose symbol has no actively trading profile.
select e.symbol from earnings_reports e
where e.report_type = 'quarterly' and e.symbol is not null
  and not exists (select 1 from company_profiles p where p.is_actively_trading and p.symbol = e.symbol)
