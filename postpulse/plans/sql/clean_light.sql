-- Raw texts with the light cleaner applied; topic names (in topic order) are the terms.
WITH RECURSIVE terms AS (
  SELECT ROW_NUMBER() OVER (ORDER BY o, topic) AS i, topic AS term
  FROM (SELECT topic, MIN(topic_order) AS o FROM topic_tags GROUP BY topic)
), base AS (
  SELECT ROW_NUMBER() OVER () AS rid, text,
         regexp_replace(text, '[\x{25A0}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}]+', '', 'g') AS s
  FROM raw_posts WHERE text IS NOT NULL
), stripped(rid, text, s, i) AS (
  SELECT rid, text, s, 0 FROM base
  UNION ALL
  SELECT st.rid, st.text, replace(st.s, t.term, ''), st.i + 1
  FROM stripped st JOIN terms t ON t.i = st.i + 1
), cleaned AS (
  SELECT text,
         regexp_replace(regexp_replace(
           regexp_replace(translate(s, chr(13) || chr(10), '  '), 'https://t.co/[\p{L}\p{N}_]+', '', 'g'),
           '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS clean
  FROM stripped WHERE i = (SELECT COUNT(*) FROM terms)
)
SELECT text, clean FROM cleaned WHERE clean <> ''
