import math

import pytest

from ctrlab.operators import cleaning as cl
from ctrlab.sources import dictionaries as D
from tests.helpers import CARRIERS, dictionaries, request_row, requests_df


def _col(df, name):
    return [r[name] for r in df.orderBy("request_id").collect()]


def test_decode_interests_exact_and_substring(spark):
    values = ["IAB1-6", "IAB1", "", None, "IAB17,IAB17-12", "IAB20-3", "IAB2, IAB9-30", "IAB99,other",
              "IAB26,IAB26-1", " IAB2 ,,iab2"]
    df = requests_df(spark, [request_row(i, interests=v) for i, v in enumerate(values)])
    exact = _col(cl.decode_interests(df, dictionaries(), "exact"), "interests")
    assert exact == ["Music", "IAB1", "", "no-value", "Sports,Football", "Air Travel",
                     "Automotive,Video & Computer Games", "IAB99,other", "Illegal Content,Illegal Content",
                     "Automotive,,iab2"]
    sub = _col(cl.decode_interests(df, dictionaries(), "substring"), "interests")
    # Without IAB1 in the dictionary, IAB17-12 is rewritten by the IAB17 rule first.
    assert sub[4] == "Sports,Sports-12"
    assert sub[5] == "Automotive0-3"
    assert sub[6] == "Automotive, Hobbies & Interests-30"
    assert sub[7] == "Hobbies & Interests9,other"
    assert sub[3] == "no-value"


def test_decode_network(spark):
    values = ["208-1", "901-77", "655-3", "208-2", "310-260", None, "208-101", "", "440-512"]
    df = requests_df(spark, [request_row(i, network=v) for i, v in enumerate(values)])
    assert _col(cl.decode_network(df, dictionaries()), "network") == [
        "Fennec", "Harbourline", "Quill", "208-2", "310-260", "no-value", "208-101", "",
        "Ostara South"]


def test_normalize_os(spark):
    values = ["iOS", "KaiOS", "WindowsPhone", "Amazon Android", "blackberry", None, "  android ", "", "IOS 17.4"]
    df = requests_df(spark, [request_row(i, os=v) for i, v in enumerate(values)])
    assert _col(cl.normalize_os(df), "os") == [
        "Ios", "Ios", "Windows", "Amazon", "blackberry", "no-value", "Android", "", "Ios"]


def test_format_size(spark):
    values = [[300, 250], [728, 90, 1], [320], [], [None, 50], None]
    df = requests_df(spark, [request_row(i, size=v) for i, v in enumerate(values)])
    assert _col(cl.format_size(df), "size") == ["300x250", "728x90", "no-value", "no-value", "no-value", "no-value"]


def test_clean_type(spark):
    values = ["1", "4", "0", "5", "CLICK", None, "2.0", "1.5", "", " 3 "]
    df = requests_df(spark, [request_row(i, type=v) for i, v in enumerate(values)])
    assert _col(cl.clean_type(df), "type") == [1.0, 4.0, -1.0, -1.0, -1.0, -1.0, 2.0, -1.0, -1.0, 3.0]


def test_encode_label_by_type(spark):
    df = requests_df(spark, [request_row(i, label=v) for i, v in enumerate(["true", "false", None, "TRUE", "1", ""])])
    assert _col(cl.encode_label(df), "label") == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    booleans = spark.createDataFrame([(1, True), (2, False), (3, None)], "request_id int, label boolean")
    assert _col(cl.encode_label(booleans), "label") == [1.0, 0.0, 0.0]
    numbers = spark.createDataFrame([(1, 1), (2, 0)], "request_id int, label int")
    assert _col(cl.encode_label(numbers), "label") == [1.0, 0.0]
    twice = cl.encode_label(cl.encode_label(df))
    assert _col(twice, "label") == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_imputation_means(spark):
    df = requests_df(spark, [request_row(1, bidfloor=1.0), request_row(2, bidfloor=2.0), request_row(3),
                             request_row(4, bidfloor=float("nan"))])
    assert _col(cl.impute_bidfloor(df), "bidfloor") == [1.0, 2.0, 1.5, 1.5]
    ts = requests_df(spark, [request_row(1, timestamp=2), request_row(2, timestamp=3), request_row(3)])
    assert _col(cl.impute_timestamp(ts), "timestamp") == [2.0, 3.0, 2.0]
    ts2 = requests_df(spark, [request_row(1, timestamp=3), request_row(2, timestamp=4), request_row(3)])
    assert _col(cl.impute_timestamp(ts2), "timestamp") == [3.0, 4.0, 4.0]
    empty = requests_df(spark, [request_row(1)])
    params = cl.fit_cleaning_params(empty)
    assert params.bidfloor_mean == 0.0 and params.timestamp_mean == 0.0


def test_clean_requests_keeps_rows_and_columns(spark):
    rows = [request_row(1, bidfloor=2.0, label="true", type="2"), request_row(1, bidfloor=2.0, label="true", type="2"),
            request_row(2), request_row(3, appOrSite="", city="  Paris ")]
    df = requests_df(spark, rows)
    out = cl.clean_requests(df, dictionaries())
    assert out.columns == df.columns
    assert out.count() == 4
    got = {r["request_id"]: r for r in out.collect()}
    assert got[2]["label"] == "no-value" and got[2]["bidfloor"] == 2.0 and got[2]["type"] == -1.0
    assert got[3]["appOrSite"] == "" and got[3]["city"] == "  Paris "


def test_fill_strings_and_stringify(spark):
    import datetime as dt
    df = requests_df(spark, [request_row(1, received_at=dt.datetime(2026, 3, 2, 1, 2, 3, 450000), bidfloor=9999.0,
                                         size=[320, None]),
                             request_row(2, received_at=dt.datetime(2026, 3, 2, 1, 2, 3), bidfloor=float("nan"),
                                         size=[])])
    filled = cl.fill_strings(df)
    assert [f.dataType for f in filled.schema.fields] == [f.dataType for f in df.schema.fields]
    assert filled.orderBy("request_id").first()["city"] == "no-value"
    text = cl.stringify(df).orderBy("request_id").collect()
    assert text[0]["received_at"] == "2026-03-02 01:02:03.45"
    assert text[1]["received_at"] == "2026-03-02 01:02:03"
    assert text[0]["bidfloor"] == "9999.0" and text[1]["bidfloor"] == "NaN"
    assert text[0]["size"] == "[320, null]" and text[1]["size"] == "[]"
    assert text[0]["city"] is None


def test_dictionary_readers_trim_and_reject_duplicates(spark, tmp_path):
    raw = spark.createDataFrame([(" 655-3\t", " NO_BRAND", "Quill "), ("274-09", "Fennec \t", "Ostara South")],
                                "code string, brand string, operator string")
    names = {r["code"]: r["name"] for r in D.carrier_names(D.read_carrier_dictionary(raw)).collect()}
    assert names == {"655-3": "Quill", "274-09": "Fennec"}
    dupes = spark.createDataFrame([("IAB2", "Automotive"), (" IAB2", "Cars")], "code string, label string")
    with pytest.raises(D.DuplicateCodeError):
        D.read_interest_dictionary(dupes)
    # A made-up carrier file: non-ASCII header, padded fields and a trailing comma.
    path = tmp_path / "carriers.csv"
    path.write_text("Número , brand , run by\n274-09,Fennec,Ostara South,\n901-77, NO_BRAND, Harbourline\n",
                    encoding="utf-8")
    loaded = {r["code"]: (r["brand"], r["operator"]) for r in D.load_carrier_csv(spark, str(path)).collect()}
    assert loaded == {"901-77": ("NO_BRAND", "Harbourline"), "274-09": ("Fennec", "Ostara South")}


def test_carrier_fixture_names(spark):
    raw = spark.createDataFrame(CARRIERS, "code string, brand string, operator string")
    names = {r["code"]: r["name"] for r in D.carrier_names(raw).collect()}
    assert names["901-77"] == "Harbourline" and names["440-512"] == "Ostara South"


def test_nan_is_not_counted_in_mean(spark):
    df = requests_df(spark, [request_row(1, bidfloor=float("nan")), request_row(2, bidfloor=4.0)])
    params = cl.fit_cleaning_params(df)
    assert params.bidfloor_mean == 4.0 and params.bidfloor_present == 1
    assert not math.isnan(_col(cl.impute_bidfloor(df), "bidfloor")[0])


def test_substring_rules_of_a_parent_are_taken_together(spark):
    pairs = [("IAB2", "Cars"), ("IAB1", "see IAB2"), ("IAB1-6", "Music"), ("IAB10-1", "Pets"), ("other", "IAB1-6")]
    codes = cl.Dictionaries(pairs, [])
    groups = spark.range(1).select(codes.interest_rules.alias("rules")).first()["rules"]
    assert [(group["parent"], len(group["rules"])) for group in groups] == [("IAB1", 2), ("IAB2", 1), ("IAB10", 1), ("other", 1)]
    texts = ["IAB1-6,IAB2", "IAB10-1", "other,IAB3", "", None]
    rows = requests_df(spark, [request_row(i, interests=text) for i, text in enumerate(texts)])
    assert _col(cl.decode_interests(rows, codes, "substring"), "interests") == [
        "see Cars-6,Cars", "see Cars0-1", "IAB1-6,IAB3", "", "no-value"]
