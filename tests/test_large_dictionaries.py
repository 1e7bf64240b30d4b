"""Dictionaries far larger than the usual taxonomy."""

from ctrlab.operators import cleaning, reports


def test_codes_of_a_large_dictionary_are_decoded(spark):
    # Invented codes, some with characters that need escaping.
    pairs = [(f"c'{k}\\é\"", f"label {k}") for k in range(200_000)]
    interests = spark.createDataFrame(pairs, "code string, label string")
    carriers = spark.createDataFrame([("9-9", "NO_BRAND", "Operator"), ("9-8", "Brand", "x")], "code string, brand string, operator string")
    dicts = cleaning.Dictionaries.from_tables(interests, carriers)
    asked = {1: ["c'0\\é\"", "c'199999\\é\"", "c'200000\\é\""], 2: ["", "c'77\\é\"", "c'77\\é\""], 3: None}
    rows = spark.createDataFrame([(k, v and ",".join(v), n) for (k, v), n in zip(asked.items(), ["9-9", "9-8", "9-7"])],
                                 "id int, interests string, network string")
    got = {row.id: row.interests for row in cleaning.decode_interests(rows, dicts).collect()}
    assert got == {1: "label 0,label 199999,c'200000\\é\"", 2: ",label 77,label 77", 3: "no-value"}
    assert [row.network for row in cleaning.decode_network(rows, dicts).orderBy("id").collect()] == ["Operator", "Brand", "9-7"]
    unknown = reports.unknown_interest_codes(rows, dicts.interest_codes).collect()
    assert [(row.token, row.occurrences, row.requests) for row in unknown if row.token] == [("c'200000\\é\"", 1, 1)]
    assert [row.network for row in reports.unknown_network_codes(rows, []).orderBy("network").collect()] == ["9-7", "9-8", "9-9"]
