-- Profiles whose industry is empty after trimming.
select symbol, load_timestamp, industry from company_profiles where trim(industry) = ''
