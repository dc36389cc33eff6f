"""Properties of the cleansing rules over generated text, checked against plain Python definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dimforge.functions import blank_to_null, fill_unknown, trim_spaces

# Characters that exercise the rules: ASCII controls, spaces, no-break and other Unicode spaces, letters.
ALPHABET = st.sampled_from(list("\x00\x01\t\n\x0b\x0c\r\x1c\x1f ab\u00a0\u1680\u2003\u2007\u202f\u205f\u3000\u00e9"))
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=40)

# Java's white space: what the feed treats as blank after stripping edges up to U+0020.
JAVA_SPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2028\u2029\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}


def python_blank_to_null(v):
    if v is None:
        return None
    s = v.strip("".join(chr(i) for i in range(0x21)))
    return None if all(ch in JAVA_SPACE for ch in s) else s


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_blank_to_null_matches_definition_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(blank_to_null("v").alias("v"))
    twice = once.select(blank_to_null("v").alias("v"))
    got_once = [r["v"] for r in once.collect()]
    assert got_once == [python_blank_to_null(v) for v in values]
    assert [r["v"] for r in twice.collect()] == got_once


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_space_trim_and_unknown_token(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(trim_spaces("v").alias("t"), fill_unknown("v").alias("u")).collect()
    for v, r in zip(values, got):
        trimmed = None if v is None else v.strip(" ")
        assert r["t"] == trimmed
        assert r["u"] == (trimmed if trimmed else "__UNKNOWN__")
