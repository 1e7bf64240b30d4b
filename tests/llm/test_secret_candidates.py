"""Key-like strings that stand close together."""

from ctrlab.llm import queries, secrets


def test_every_key_of_a_part_is_a_candidate(spark):
    # Invented keys.
    a, b, c = "eyJhbGciOiJub25lIn0", "eyJ1c2VyIjoiYW5uYSJ9", "c2lnbmF0dXJlLW9mLWl0"
    rows = [(1, f"token={a}.{b}.{c} end", "x"), (2, f"keys: [{a}|{b}&{{{c}", "x")]
    found = secrets.find_candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((row.doc_id, row.position, row.candidate) for row in found) == [
        (k, at, key) for k in (1, 2) for at, key in enumerate((a, b, c))]
    assert {(row.before, row.after) for row in found if row.doc_id == 1} == {("token", "end")}


# Invented keys and names.
KEY = "9f3Kd02mXq7Lz81bTn4v"
ASSIGNMENTS = [
    (f"API_KEY={KEY}", True), (f'token="{KEY}"', True), (f"secret: {KEY}", True), (f'{{"password": "{KEY}"}}', True),
    (f'token = "{KEY}"', True), ('title = "your_example_page_name"', False), ("see Donaudampfschifffahrt there", False),
    (f"commit {KEY}", None), ("password=qwhzkvnrtplmxcbd", None),
]


def test_labels_of_usual_assignments(spark):
    docs = spark.createDataFrame([(k, text, "x") for k, (text, _) in enumerate(ASSIGNMENTS)], "doc_id long, text string, source string")
    got = {row.doc_id: row.label for row in secrets.find_candidates(docs).withColumn("label", secrets.label_by_naming()).collect()}
    assert got == {k: label for k, (_, label) in enumerate(ASSIGNMENTS)}


def test_ready_query_finds_planted_keys_and_takes_empty_tables(spark, tmp_path):
    texts = [f"{text} and so on {k}" for k in range(30) for text, _ in ASSIGNMENTS]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = {row.doc_id: row.is_secret for row in queries.secret_findings(spark, f"{tmp_path}/some").collect()}
    for k, (_, label) in enumerate(ASSIGNMENTS):
        assert label is None or found[k] == label
    assert queries.secret_findings(spark, f"{tmp_path}/none").count() == 0
