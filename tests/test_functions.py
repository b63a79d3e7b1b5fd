"""Column functions: dates, times and percent labels."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from tillroll.functions.dates import decode_date_time, hhmm_minutes, parse_day_first
from tillroll.functions.formats import percent_text
from tillroll.functions.text import contains_ignore_case, display_name, full_name


def test_parse_day_first(spark):
    cases = {
        "10/8/2021": dt.date(2021, 8, 10),
        "10-08-2021": dt.date(2021, 8, 10),
        "1/1/2024": dt.date(2024, 1, 1),
        "29/02/2024": dt.date(2024, 2, 29),
        "29/02/2023": None,
        "31/2/2023": None,
        "1/13/2023": None,
        "5/3-2023": None,
        "5/3/23": None,
        "": None,
        "   ": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_day_first("s").alias("d")).collect()}
    assert got == cases


def test_decode_date_time(spark):
    rows = [(20230314, 905), (20230314, 2359), (20230314, 2400), (20230314, 1060), (20230230, 900),
            (20231301, 900), (20230314, None), (None, 900)]
    df = spark.createDataFrame(rows, "d int, t int")
    got = [r.x for r in df.select(decode_date_time("d", "t").alias("x")).collect()]
    assert got == [dt.datetime(2023, 3, 14, 9, 5), dt.datetime(2023, 3, 14, 23, 59), None, None, None, None, None, None]
    mins = [r.m for r in df.select(hhmm_minutes("t").alias("m")).collect()]
    assert mins == [545, 1439, None, None, 540, 540, None, 540]


def test_percent_text_rounds_half_away_from_zero_exactly(spark):
    pairs = [("1.00", "8.00"), ("1.00", "3.00"), ("2.00", "3.00"), ("0.00", "5.00"), ("5.00", "5.00"),
             ("0.05", "40.00"), ("1.25", "1000.00"), ("12.34", "56.78"), ("3.00", "0.00")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "p decimal(38,2), w decimal(38,2)")
    got = [r.x for r in df.select(percent_text("p", "w").alias("x")).collect()]
    want = []
    for a, b in pairs:
        if Decimal(b) == 0:
            want.append(None)
        else:
            q = (Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            want.append(f"{q}%")
    assert got == want
    assert got[0] == "12.5%" and got[3] == "0.0%" and got[4] == "100.0%"


def test_names_and_literal_contains(spark):
    df = spark.createDataFrame(
        [(" Ana ", "Lee "), ("Bo", None), ("x%y", "Mo_re")], "first_name string, last_name string"
    )
    got = df.select(full_name().alias("f"), display_name().alias("d")).collect()
    assert [tuple(r) for r in got] == [("Ana Lee", "Lee, Ana"), (None, None), ("x%y Mo_re", "Mo_re, x%y")]
    hits = df.filter(contains_ignore_case("first_name", "X%")).count()
    misses = df.filter(contains_ignore_case("first_name", "a_a")).count()
    assert (hits, misses) == (1, 0)


def test_parse_day_first_agrees_with_the_calendar(spark):
    import random

    rng = random.Random(17)
    texts = []
    for _ in range(600):
        day, month, year = rng.randint(0, 32), rng.randint(0, 13), rng.choice([1999, 2000, 2023, 2024, 23])
        sep = rng.choice(["/", "-", "/-"])
        first, second = (sep, sep) if len(sep) == 1 else ("/", "-")
        d_txt = f"{day:02d}" if rng.random() < 0.5 else str(day)
        m_txt = f"{month:02d}" if rng.random() < 0.5 else str(month)
        texts.append(f"{d_txt}{first}{m_txt}{second}{year}")

    def expected(text):
        import re

        m = re.fullmatch(r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})", text)
        if not m:
            return None
        try:
            return dt.date(int(m.group(4)), int(m.group(3)), int(m.group(1)))
        except ValueError:
            return None

    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = {r.s: r.d for r in df.select("s", parse_day_first("s").alias("d")).collect()}
    assert got == {x: expected(x) for x in texts}
    assert any(v is not None for v in got.values()) and any(v is None for v in got.values())


def test_decode_date_time_agrees_with_datetime(spark):
    import random

    rng = random.Random(23)
    rows = [(rng.choice([2023, 2024]) * 10000 + rng.randint(0, 13) * 100 + rng.randint(0, 32),
             rng.randint(0, 25) * 100 + rng.randint(0, 61)) for _ in range(600)]

    def expected(d, t):
        try:
            return dt.datetime(d // 10000, d // 100 % 100, d % 100, t // 100, t % 100)
        except ValueError:
            return None

    df = spark.createDataFrame(rows, "d int, t int")
    got = [(r.d, r.t, r.x) for r in df.select("d", "t", decode_date_time("d", "t").alias("x")).collect()]
    assert got == [(d, t, expected(d, t)) for d, t in rows]


def test_percent_text_agrees_with_decimal_rounding(spark):
    import random

    rng = random.Random(29)
    pairs = []
    for _ in range(600):
        whole = Decimal(rng.randint(1, 10**7)) / 100
        part = (whole * Decimal(rng.randint(0, 1000)) / 1000).quantize(Decimal("0.01"))
        pairs.append((part, whole))
    df = spark.createDataFrame(pairs, "p decimal(38,2), w decimal(38,2)")
    got = [r.x for r in df.select(percent_text("p", "w").alias("x")).collect()]
    want = [f"{(p * 100 / w).quantize(Decimal('0.1'), rounding=ROUND_HALF_UP)}%" for p, w in pairs]
    assert got == want
