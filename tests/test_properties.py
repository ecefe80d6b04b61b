"""Brute-force checks of the parsing rules against Python's decimal and datetime."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.functions import iso_instant, parse_measure

NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")

texts = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=4, min_value=-10**6, max_value=10**6).map(str),
    st.builds(lambda i, f: f"{i}.{f}", st.integers(-9999, 9999), st.text("0123456789", min_size=1, max_size=9)),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(-999, 999), st.integers(-4, 4)),
    st.builds(lambda i: f" {i}.5 ", st.integers(-99, 99)),
    st.sampled_from(["", "ERR", "-999", "1.", ".5", "+3.25", "82.5d", "0x1p3", "1,5", "--1", "1e", "NaN"]),
)


def expected_value(text: str, decimals: int):
    if not NUMBER.match(text):
        return "nan" if text.strip().lower() == "nan" else None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    return float(value.quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40), st.sampled_from([1, 2]))
def test_measure_rounding_matches_decimal(spark, values, decimals):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_measure("v", decimals)).collect()]
    for text, value in zip(values, got):
        want = expected_value(text, decimals)
        if want == "nan":
            assert value != value, text
        else:
            assert value == want, (text, value, want)


offsets = st.one_of(st.just("Z"), st.just(""), st.builds(lambda s, h, m: f"{s}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45])))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)), offsets, st.booleans()), min_size=1, max_size=30))
def test_iso_instants_match_python(spark, stamps):
    texts = []
    for moment, offset, frac in stamps:
        body = moment.strftime("%Y-%m-%dT%H:%M:%S") + (f".{moment.microsecond:06d}" if frac else "")
        texts.append(body + offset)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(iso_instant("v")).collect()]
    for text, value in zip(texts, got):
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        want = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert value == want, (text, value, want)
