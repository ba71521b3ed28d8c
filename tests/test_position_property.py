"""The Spark position parser agrees with a plain Python parser on generated text, odd text included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peakreel.functions.mediatime import hms, position_seconds


def python_position(text):
    """Brute-force parser of the accepted position grammar, written without regular expressions."""
    if text is None:
        return None
    t = text.strip(" ")
    if len(t) >= 11 and t[4] == "-" and t[7] == "-" and t[10] in " T" and (t[:4] + t[5:7] + t[8:10]).isdigit() \
            and all(c.isascii() for c in t[:10]):
        t = t[11:]
    parts = t.split(":")
    if len(parts) not in (2, 3):
        return None
    h, m = parts[0], parts[1]
    s = parts[2] if len(parts) == 3 else "0"
    if len(parts) == 3 and "." in s:
        s, frac = s.split(".", 1)
        if not frac or not (frac.isascii() and frac.isdigit()):
            return None
    ok = (1 <= len(h) <= 3 and h.isascii() and h.isdigit() and 1 <= len(m) <= 2 and m.isascii() and m.isdigit()
          and 1 <= len(s) <= 2 and s.isascii() and s.isdigit() and int(m) < 60 and int(s) < 60)
    return int(h) * 3600 + int(m) * 60 + int(s) if ok else None


def fmt_sec(sec):
    return None if sec is None else f"{sec // 3600:02d}:{sec % 3600 // 60:02d}:{sec % 60:02d}"


digits = st.text(alphabet="0123456789", min_size=0, max_size=4)
piece = st.one_of(digits, st.sampled_from(["", "x", "-1", "NaN", " ", "٣", "60", "59", "5"]))
candidate = st.one_of(
    st.none(),
    st.builds(lambda a, b: f"{a}:{b}", piece, piece),
    st.builds(lambda a, b, c: f"{a}:{b}:{c}", piece, piece, piece),
    st.builds(lambda a, b, c, f: f"{a}:{b}:{c}.{f}", piece, piece, piece, digits),
    st.builds(lambda d, a, b, c: f"2023-09-0{d} {a}:{b}:{c}", st.integers(1, 9), piece, piece, piece),
    st.builds(lambda a, b: f"  {a}:{b}  ", piece, piece),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(candidate, min_size=300, max_size=300))
def test_parser_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [(r.p, r.t) for r in df.select(position_seconds("m").alias("p"), hms(position_seconds("m")).alias("t"))
           .collect()]
    want = [(python_position(v), fmt_sec(python_position(v))) for v in values]
    assert got == want
