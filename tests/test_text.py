"""Text repair and classification against plain-Python versions of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.functions.text import (
    MOJIBAKE_MARKER,
    classify_text_issue,
    clean_text,
    fix_mojibake,
    flag_text_issue,
)
from salesflow.plans.generator import corrupt_text

CP1252 = {}
for b in range(0x80, 0xA0):
    try:
        CP1252[bytes([b]).decode("cp1252")] = b
    except UnicodeDecodeError:
        pass


def py_fix(s):
    if s is None or not re.search(MOJIBAKE_MARKER, s):
        return s
    out = bytearray()
    for ch in s:
        if ch in CP1252:
            out.append(CP1252[ch])
        elif ord(ch) <= 0xFF:
            out.append(ord(ch))
        else:
            return s
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return s


def py_mojibake(s):
    return "".join(chr(b) if not (0x80 <= b < 0xA0) else next((k for k, v in CP1252.items() if v == b), chr(b)) for b in s.encode("utf-8"))


def py_clean(s):
    if s is None:
        return None
    s = s.replace("&amp;", "&").replace("&aacute;", "á").replace("&eacute;", "é")
    s = py_fix(s).replace("�", "")
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


def py_class(s):
    if s is None:
        return "limpio"
    if "�" in s:
        return "caracter_reemplazo"
    if re.search(MOJIBAKE_MARKER, s):
        return "mojibake"
    if re.search(r"&[a-zA-Z]+;", s):
        return "entidad_html"
    if re.search(r"^ | $|  ", s):
        return "espacios"
    return "limpio"


# Damaged product names made up for the test.
SAMPLES = [
    None, "", "Jabón", "JabÃ³n", "Vela aromÃ¡tica â€” Invierno", "JabÃƒÂ³n", "SÃO PAULO", "Ã", "Ã¿Ã",
    "cafÃ© \U0001F600", "Jab&oacute;n &amp; Co.", "&amp;aacute;", "Arom�tico  Jabón ",
    "   VELA ARÓMATICA   ", "a\tb\nc", "â„¢ mark", "Ã\x81lamos", "x\x81y Ã©", "plain text",
]


def test_repair_matches_python_rules(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    rows = df.select(
        "s", fix_mojibake("s").alias("r"), clean_text("s").alias("c"), classify_text_issue("s").alias("k")
    ).collect()
    for row in rows:
        assert row.r == py_fix(row.s), row.s
        assert row.c == py_clean(row.s), row.s
        assert row.k == py_class(row.s), row.s


def test_flag_is_three_valued(spark):
    df = spark.createDataFrame(
        [(" x ", None), (None, None), ("a  b", None), ("ok", "CafÃ©"), ("ok", None), ("ok", "fine")], "n string, c string"
    )
    got = [r.f for r in df.select(flag_text_issue("n", "c").alias("f")).collect()]
    assert got == [None, None, True, True, None, False]


def test_doubly_damaged_loses_one_layer(spark):
    once = py_mojibake("Jabón")
    twice = py_mojibake(once)
    df = spark.createDataFrame([(twice,)], "s string")
    assert df.select(fix_mojibake("s")).first()[0] == once


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="abcdeáéíóúñÁÉÍÓÚÑ—“”€ ", min_size=1, max_size=30))
def test_mojibake_round_trip(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    damaged = corrupt_text(F.col("s"), F.lit(0))
    row = df.select(damaged.alias("d"), fix_mojibake(damaged).alias("r")).first()
    assert row.d == py_mojibake(text)
    expected = text if re.search(MOJIBAKE_MARKER, row.d) else row.d
    assert row.r == expected


def test_steps_that_find_nothing_change_nothing(spark):
    # Damaged names made up for the test: removed characters between spaces, and line ends after a space.
    names = ["Vela", "a \ufffd b", "Ã¡ ï¿½ b", "Ã¡ Ã¯Â¿Â½ b", "a\tb", " a", "a ", "a &amp; b", "a \n", "a \r\n", "a \u2028", "a \n\n", "a\n", "½ kg", "", None]
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "i int, s string")
    found = rows.select("s", clean_text("s"), clean_text("s", 2), classify_text_issue("s"), flag_text_issue("s", "s")).collect()
    for name, once, twice, issue, flag in found:
        # Java knows more line ends than Python.
        assert once == py_clean(name) and issue == py_class(name and re.sub("\r\n|\u2028", "\n", name)), name
        assert flag == (None if name is None else bool(re.search(f"{MOJIBAKE_MARKER}|&[a-zA-Z]+;|  |\ufffd", name))), name
        assert twice is None or not re.search("^ | $|  |\t", twice), name
