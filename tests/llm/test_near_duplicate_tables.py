"""What the search for near duplicates moves between tasks."""

from partnerlake.llm import near_duplicates


def test_rows_of_buckets_are_plain_numbers(spark, monkeypatch):
    # each set is in many buckets, so anything longer would be moved as many times
    tables, stored = {}, near_duplicates.stored

    def remember(df, label):
        tables[label] = df
        return stored(df, label)

    monkeypatch.setattr(near_duplicates, "stored", remember)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(4)] + [(9, "one text apart from all others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 9]
    assert {kind for _, kind in tables["buckets"].dtypes} == {"bigint"}
