"""Strict documents, times, JSON text and number forms."""

import json

import pytest
from pyspark.sql import functions as F

from tidewatch.functions import payloads
from tidewatch.functions import variant as V
from tidewatch.operators.ranking import rank_rows
from tidewatch.sources.responses import parse_xml


def each(spark, values, kind, make):
    rows = spark.createDataFrame(list(enumerate(values)), f"i int, v {kind}").select("i", make(F.col("v")).alias("o")).collect()
    return [r.o for r in sorted(rows, key=lambda r: r.i)]


def test_only_whole_documents_parse(spark):
    good = ["{}", " [1, 2] ", '"x"', "5", "null", '{"a": "]"}']
    bad = ["{} Hope this helps!", "[1] [2]", "1,2", "", "   ", "{", "[1]]", "{}}", '{"a": 1},"b"']
    assert each(spark, good + bad, "string", lambda v: V.parse_document(v).isNotNull()) == [True] * len(good) + [False] * len(bad)


def test_only_whole_xml_parses(spark):
    good = ["<rss><channel>x</channel></rss>", "<?xml version='1.0'?>\n<rss/>\n<!-- end -->", "<feed><a/></feed>"]
    bad = ["<rss/> words", "<rss></rss><rss></rss>", "<rss><channel>", "words", "", "<rss/></document>"]
    got = each(spark, good + bad, "string", lambda v: parse_xml(v, "rss", "channel:string")["well_formed"])
    assert got == [True] * len(good) + [False] * len(bad)


def test_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        texts = ["2026-01-05", "2026-01-05Z", "2026-01-05+02:00", "2026-01-05T03:00", "2026-01-05T03:00-05", "2026-13-01"]
        got = each(spark, texts, "string", lambda v: F.unix_seconds(V.instant_text(v)))
        day = 1_767_571_200
        assert got == [day, day, day - 7200, day + 10_800, day + 28_800, None]
        seconds = ["0", "1767571200.5", "1e18", "-1e300", "253402300800"]
        assert each(spark, seconds, "string", lambda v: F.unix_seconds(V.instant_value(F.try_parse_json(v)))) == [0, day, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


TEXTS = ["plain", "line break", "next\u0085line", 'quote " \\ \n', "", "é "]


def test_json_text_is_kept(spark):
    assert [json.loads(t) for t in each(spark, TEXTS, "string", payloads.json_string)] == TEXTS
    bodies = [json.dumps({"text": t, "model_version": "old", "n": [1]}, ensure_ascii=False) for t in TEXTS]
    stamped = each(spark, bodies, "string", lambda v: payloads.set_json_key(v, "model_version", F.lit("new")))
    assert [json.loads(s) for s in stamped] == [{"text": t, "model_version": "new", "n": [1]} for t in TEXTS]
    assert each(spark, ["{}", "{} and words"], "string", lambda v: payloads.set_json_key(v, "k", F.lit("v"))) == ['{"k":"v"}', "{} and words"]


def test_numbers_take_their_shortest_form(spark):
    numbers = [0.0, 0.5, 0.0005, 0.0001, 0.00012345678901234567, 0.00001, 1.5e-7, 12_000_000.0, 123456789.125, 9.007199254740993e15, 1e16, 4e18, -0.00025, 1e300]
    assert each(spark, numbers, "double", payloads.json_number) == [repr(x) for x in numbers]


@pytest.mark.parametrize("merge", ["true", "false"])
def test_ranks_are_complete_for_wide_rows(spark, merge):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        n = 200_000
        wide = spark.range(n, numPartitions=7).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
        ranked = rank_rows(wide, [F.desc("k"), F.asc("id")])
        facts = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
        assert tuple(facts) == (n, n, 1, n, n)
        top = [r.id for r in ranked.orderBy("rank").limit(5).collect()]
        assert top == [r.id for r in wide.orderBy(F.desc("k"), "id").limit(5).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
