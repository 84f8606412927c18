"""Queries without reference SQL, checked against plain Python versions
written from their definitions, over whole tables."""

import math

import regex

from postpulse.operators.ingest import tag_terms
from postpulse.plans import queries as Q
from postpulse.sources.tables import read_table

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       "
      "         　")
WS_CLASS = "[" + regex.escape(WS) + "]"
WORD = r"[\p{L}\p{N}_]"
PUNCT = "[" + regex.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") + "]"
EMOJI_BASIC = "[■-➿\U0001f1e0-\U0001f1ff\U0001f300-\U0001f64f\U0001f680-\U0001f6ff\U0001f900-\U0001f9ff]+"
EMOJI_WIDE = "[☀-➿\U0001f1e6-\U0001f1ff\U0001f300-\U0001f64f\U0001f680-\U0001faff]+"


def py_trim(s):
    return s.strip(WS)


def py_standard(s, terms):
    if s is None:
        return None
    s = s.lower()
    s = regex.sub(EMOJI_BASIC, "", s)
    for t in terms:
        s = s.replace(t.lower(), "")
    s = regex.sub("https?://[^" + regex.escape(WS) + "]+", "", s)
    s = regex.sub(WS_CLASS + "+", " ", s.replace("\r", " ").replace("\n", " "))
    s = regex.sub(PUNCT, "", s)
    s = py_trim(s)
    return s or None


def py_light(s, terms):
    if s is None:
        return None
    s = regex.sub(EMOJI_BASIC, "", s)
    for t in terms:
        s = s.replace(t, "")
    s = s.replace("\r", " ").replace("\n", " ")
    s = regex.sub(r"https://t.co/" + WORD + "+", "", s)
    s = py_trim(s)
    return s or None


def py_strict(s):
    if s is None:
        return None
    s = s.lower()
    s = regex.sub(EMOJI_WIDE, "", s)
    s = regex.sub("https?://[^" + regex.escape(WS) + "]+|www\\.[^" + regex.escape(WS) + "]+", "", s)
    s = regex.sub("[︎️‍]", "", s)
    s = regex.sub("#" + WORD + "+", "", s)
    s = regex.sub("@" + WORD + "+", "", s)
    s = regex.sub("(?<!" + WORD + r")\p{Nd}+(?!" + WORD + ")", "", s)
    s = regex.sub(WS_CLASS + "+", " ", s.replace("\r", " ").replace("\n", " "))
    s = regex.sub(PUNCT, "", s)
    s = regex.sub(r"[\p{C}\p{P}\p{S}]", "", s)
    return py_trim(s)


def _mismatch_share(got, want):
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    return len(bad) / max(len(want), 1), bad[:3]


def test_clean_standard_matches_python(spark, sf001):
    terms = tag_terms(read_table(spark, sf001, "topic_tags"))
    raw = [r.text for r in read_table(spark, sf001, "raw_posts", ["text"]).collect()]
    want = sorted((t, c) for t in raw if (c := py_standard(t, terms)) is not None)
    got = sorted(tuple(r) for r in Q.clean_standard(spark, sf001).collect())
    assert len(got) == len(want)
    share, first = _mismatch_share(got, want)
    assert share == 0, first


def test_clean_light_matches_python(spark, sf001):
    from postpulse.operators.ingest import topic_names
    terms = topic_names(read_table(spark, sf001, "topic_tags"))
    raw = [r.text for r in read_table(spark, sf001, "raw_posts", ["text"]).collect()]
    want = sorted((t, c) for t in raw if (c := py_light(t, terms)) is not None)
    got = sorted(tuple(r) for r in Q.clean_light(spark, sf001).collect())
    assert len(got) == len(want)
    share, first = _mismatch_share(got, want)
    assert share == 0, first


def test_clean_strict_matches_python(spark, sf001):
    rows = read_table(spark, sf001, "labelled_corpus", ["row_id", "tweet"]).collect()
    want = {r.row_id: py_strict(r.tweet) for r in rows}
    got = {r.row_id: r.clean for r in Q.clean_strict(spark, sf001).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    # Java's Unicode tables are older than Python's, so a handful of newly
    # assigned symbols may be classified differently.
    assert len(bad) <= max(1, len(want) // 500), bad[:3]


def test_assign_ids_cover_the_next_range(spark, sf001):
    start = max(r.tweet_id for r in read_table(spark, sf001, "staging_posts", ["tweet_id"]).collect())
    n = read_table(spark, sf001, "raw_posts", ["text"]).count()
    ids = sorted(r.tweet_id for r in Q.assign_ids(spark, sf001).collect())
    assert ids == list(range(start + 1, start + n + 1))


def test_latency_quantiles_within_rank_error(spark, sf001):
    log = read_table(spark, sf001, "scoring_log").collect()
    obs = {}
    for r in log:
        obs.setdefault(r.model_version, {})[r.request_id] = r.duration_s
    for row in Q.latency_quantiles(spark, sf001).collect():
        values = sorted(obs[row.model_version].values())
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            le = sum(x <= v for x in values) / len(values)
            lt = sum(x < v for x in values) / len(values)
            assert le >= q - 0.01 and lt <= q + 0.01


def test_approx_distinct_within_five_percent(spark, sf001):
    rows = read_table(spark, sf001, "staging_posts", ["topic", "content", "created_at"]).collect()
    exact = {}
    for r in rows:
        exact.setdefault((r.topic, r.created_at.date()), set()).add(r.content)
    for r in Q.approx_distinct_posts(spark, sf001).collect():
        true = len(exact[(r.topic, r.day)])
        assert abs(r.distinct_contents - true) <= 0.05 * true and r.distinct_contents <= r.posts


def test_tokenize_fixed_shapes(spark, sf0001):
    rows = Q.tokenize_fixed(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert len(r.input_ids) == 128 and len(r.attention_mask) == 128
        n = sum(r.attention_mask)
        assert r.attention_mask == [1] * n + [0] * (128 - n)
        assert r.input_ids[0] == 49406 and r.input_ids[n - 1] == 49407
        assert all(i == 0 for i in r.input_ids[n:])


def _parse_exact(s):
    import datetime as dt
    if s is None or not regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_ingest_matches_python(spark, sf001, scratch):
    import datetime as dt
    from postpulse.plans import ingest as PI
    raw_df, tags_df = read_table(spark, sf001, "raw_posts"), read_table(spark, sf001, "topic_tags")
    terms = tag_terms(tags_df)
    order = {}
    for r in tags_df.collect():
        order[r.topic] = min(order.get(r.topic, r.topic_order), r.topic_order)
    best = {}
    for r in raw_df.collect():
        if r.text is None:
            continue
        key = (r.file_name, py_trim(r.text))
        rank = (order.get(r.topic, 2**31 - 1), r.date_created is None, r.date_created or "",
                r.date_scrape, r.topic, r.file_name)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    want = []
    for _, r in best.values():
        created, crawl = _parse_exact(r.date_created), _parse_exact(r.date_scrape)
        if created is None or crawl is None or len(r.topic) > 255:
            continue
        content = py_standard(r.text, terms)
        if content is not None:
            want.append((r.topic, content, crawl, created))
    store = PI.StagingStore(f"{scratch}/s", f"{scratch}/q", f"{scratch}/l")
    out = PI.ingest_posts(spark, raw_df, tags_df, store, dt.datetime(2024, 4, 1))
    got = sorted((r.topic, r.content, r.crawl_at, r.created_at) for r in out.collect())
    assert got == sorted(want)
