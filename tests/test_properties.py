"""Property tests: parsing rules against plain-Python statements of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arcwallet.functions.cards import mac_of, rfid_of
from arcwallet.operators.orders import normalize_cards

MESSAGES = st.lists(st.text(alphabet="{}<>aZ9 \r\n", max_size=14), min_size=40, max_size=40)
SCANS = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 aX\r", max_size=24)),
                 min_size=40, max_size=40)


def card_rule(m: str):
    i, j = m.find("{"), m.find("}")
    return m[i:j + 1] if i >= 0 and j > i else None


def mac_rule(m: str):
    i, j = m.find("<"), m.find(">")
    return m[i + 1:j] if i >= 0 and j > i + 1 else None


def scan_rule(s):
    digits = "".join(c for c in (s or "") if c in "0123456789")
    if not digits or int(digits) > 9223372036854775807:
        return None, None
    n = int(digits)
    return "{%X}" % n, "%08X" % (n & 0xFFFFFFFF)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MESSAGES)
def test_message_parsing_follows_the_rule(spark, messages):
    df = spark.createDataFrame([(m,) for m in messages], "message string")
    got = [(r.r, r.m) for r in df.select(rfid_of(F.col("message")).alias("r"),
                                         mac_of(F.col("message")).alias("m")).collect()]
    assert got == [(card_rule(m), mac_rule(m)) for m in messages]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SCANS)
def test_card_keys_follow_the_rule(spark, scans):
    df = normalize_cards(spark.createDataFrame([(s,) for s in scans], "card_scan string"))
    assert [(r.rfid, r.low32) for r in df.collect()] == [scan_rule(s) for s in scans]
