lp as (select * from (select *, row_number() over (partition by slate_date
                                        order by fetched_at desc, page_id desc) as rn_p
                      from lineup_pages) where rn_p = 1),
parsed as (select slate_date,
             regexp_extract_all(html, '<div class="lineup__abbr">([^<]*)</div>', 1) as abbrs,
             list_filter(regexp_extract_all(html, '(?s)(<li\b[^>]*>.*?</li>)', 1),
                         lambda x: list_contains(string_split_regex(
                           regexp_extract(x, '^<li\b[^>]*?\bclass="([^"]*)"', 1), '\s+'),
                           'is-pct-play-100')) as st,
             list_filter(regexp_extract_all(html, '(?s)(<li\b[^>]*>.*?</li>)', 1),
                         lambda x: list_contains(string_split_regex(
                           regexp_extract(x, '^<li\b[^>]*?\bclass="([^"]*)"', 1), '\s+'),
                           'is-pct-play-0')) as ot
           from lp),
s1 as (select slate_date, abbrs, unnest(st) as item, unnest(generate_series(0, len(st) - 1)) as i
       from parsed),
o1 as (select slate_date, unnest(ot) as item from parsed),
named as (
  select slate_date, 'starter' as status, abbrs[i // 5 + 1] as team_abbreviation, item from s1
  union all
  select slate_date, 'out', cast(null as varchar), item from o1),
decoded as (
  select slate_date, status, team_abbreviation,
         replace(replace(replace(replace(replace(replace(replace(
           regexp_extract(regexp_extract(item, '(?s)(<a\b[^>]*>)', 1), '\btitle="([^"]*)"', 1),
           '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&quot;', '"'), '&lt;', '<'),
           '&gt;', '>'), '&amp;', '&') as player_name,
         regexp_extract(item, '(?s)<div\b[^>]*>([^<]*)</div>', 1) as position
  from named
  where status = 'out' or team_abbreviation is not null),
statuses as (
  select slate_date, player_name, status, team_abbreviation, position from (
    select *, row_number() over (partition by slate_date, player_name, status
                                 order by team_abbreviation nulls first, position nulls first) as rn_s
    from decoded) where rn_s = 1)
