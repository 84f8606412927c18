"""Golden cases and properties of the three cleaners."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions.timefmt import parse_exact_ts
from postpulse.functions import text as T

GOLDEN = [
    # input, light, standard, strict
    ("I hate this trend", "I hate this trend", "i hate this trend", "i hate this trend"),
    ("Great #Launch \U0001F600 https://t.co/Ab1", "Great #Launch", "great", "great"),
    ("good - bad", "good - bad", "good  bad", "good  bad"),
    ("a\r\nb\xa0\xa0c", "a  b\xa0\xa0c", "a b c", "a b c"),
    ("@Bob won 42 games in 2nd www.x.com", "@Bob won 42 games in 2nd www.x.com",
     "bob won 42 games in 2nd wwwxcom", "won games in 2nd"),
    ("#launchpad Product news", "pad Product news", "pad product news", "product news"),
    ("❤️", "️", "️", ""),
    ("\U0001F600 https://t.co/x !!!", "!!!", None, ""),
    ("It’s “ok” €5", "It’s “ok” €5", "it’s “ok” €5", "its ok"),
    (None, None, None, None),
]


def _apply(spark, column):
    df = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


def test_clean_light_golden(spark):
    assert _apply(spark, T.clean_light("t", ["#launch"])) == [g[1] for g in GOLDEN]


def test_clean_standard_golden(spark):
    assert _apply(spark, T.clean_standard("t", ["#launch"])) == [g[2] for g in GOLDEN]


def test_clean_strict_golden(spark):
    assert _apply(spark, T.clean_strict("t")) == [g[3] for g in GOLDEN]


def test_standard_with_topic_names_as_terms(spark):
    out = _apply(spark, T.clean_standard("t", ["Product"]))
    assert out[5] == "launchpad news"


def test_strict_with_stopwords(spark):
    out = _apply(spark, T.clean_strict("t", ["this", "in"]))
    assert out[0] == "i hate trend"
    assert out[2] == "good bad"


def test_remove_stopwords_keeps_order_and_drops_repeats(spark):
    df = spark.createDataFrame([("Via  the road via today", ), (None,), ("",)], "t string")
    out = [r[0] for r in df.select(T.remove_stopwords("t", ["via", "TODAY"])).collect()]
    assert out == ["the road", None, ""]


def test_hashtags_are_distinct_lower_case(spark):
    df = spark.createDataFrame([("#Zenta9 and #zenta9 #ZentaPhones!",)], "t string")
    assert df.select(T.hashtags("t")).first()[0] == ["#zenta9", "#zentaphones"]


def test_contains_token_respects_word_boundaries(spark):
    df = spark.createDataFrame([("go #HarborFest!",), ("#harborfest2024",), ("x_#harborfest",)], "t string")
    out = [r[0] for r in df.select(T.contains_token("t", "#harborfest")).collect()]
    assert out == [True, False, False]


def _py_strip(s: str) -> str:
    return s.strip()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\n\r\xa0　 ab#@1.!")), max_size=12),
                min_size=1, max_size=20))
def test_strip_edges_matches_python_strip(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(T.strip_edges("t")).collect()]
    assert got == [_py_strip(t) for t in texts]


@pytest.mark.parametrize("fn", [T.clean_light, T.clean_standard, T.clean_strict])
def test_cleaners_have_no_python_udf(spark, fn):
    df = spark.createDataFrame([("x",)], "t string").select(fn("t").alias("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_real_times_of_the_exact_form_parse(spark):
    good = "2024-02-29 23:59:59"
    odd = ["2024-02-29 23:59:60", good + "\n", " " + good, "2023-02-29 10:00:00", "2024-02-29T23:59:59", "", None]
    rows = spark.createDataFrame([(t,) for t in [good, *odd]], "t string")
    assert [str(r[0]) for r in rows.select(parse_exact_ts("t")).collect()] == [good] + ["None"] * len(odd)


def test_hashtags_go_as_if_one_after_the_other(spark):
    # Made-up texts; in some, one deletion puts another hashtag together.
    terms = ["#rally", "#go", "#goal", "#a.b", "#rally24", "#\\E"]
    texts = ["#go#rallyal now", "x #rally24 #goal #goals", "#a.b #axb", "#\\E#", "#goal\u00a0#go", "##go", "", None, "\n#rally\t#rallyrally"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")

    def plain(text):
        for term in terms:
            text = text and text.replace(term, "")
        return text

    assert [r[0] for r in rows.select(T.strip_terms("text", terms)).collect()] == [plain(t) for t in texts]


def test_spaces_are_those_of_python(spark):
    texts = [f"{chr(i)} a{chr(i)}b {chr(i)}" for i in range(1, 0x3100) if not 0xD800 <= i < 0xE000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", T.strip_edges("text"), T.collapse_space("text")).collect()
    for text, edges, single in found:
        assert edges == text.strip()
        assert single == re.sub(r"\s+", " ", text)
