-- Page counts by URL host, path and the 'ref' parameter.
with u as (
    select url, replace(replace(url, 'http://', ''), 'https://', '') as s from pages
),
parts as (
    select
        split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as host,
        split_part(right(s, length(s) - coalesce(nullif(strpos(s, '/'), 0), strpos(s, '?') - 1)), '?', 1) as path,
        nullif(split_part(split_part(url, 'ref=', 2), '&', 1), '') as param
    from u
)
select host, path, param, count(*) as n from parts group by all
