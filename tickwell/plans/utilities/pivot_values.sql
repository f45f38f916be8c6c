-- Earnings rows per symbol for each report time.
select symbol, count(*) filter (where report_time = 'pre-market') as pre_market,
    count(*) filter (where report_time = 'post-market') as post_market
from earnings_reports group by symbol
