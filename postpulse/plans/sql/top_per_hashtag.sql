with found as (
  select regexp_replace(text, '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') as text,
         count(*) as times_found
  from raw_posts where text is not null group by 1),
carried as (
  select distinct text, times_found, lower(unnest(regexp_extract_all(text, '#[\pL\pN_]+'))) as key from found),
tags as (select lower(hashtag) as key, min(hashtag) as hashtag from topic_tags where active group by 1),
ranked as (
  select hashtag, row_number() over (partition by hashtag order by times_found desc, text) as rank, text, times_found
  from carried join tags using (key))
select hashtag, rank::int as rank, text, times_found from ranked where rank <= 20
