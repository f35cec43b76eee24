"""Symbols that are spelt in several ways; the rows are made up for the test."""

from quoteflow.operators.symbols import symbol_variants


def test_spellings_of_one_symbol_are_found(spark):
    totals = spark.createDataFrame(
        [("APPL", 5), ("appl", 2), ("ＡＰＰＬ", 1), ("AAPL", 9), ("A B", 1), ("AB", 1), ("straße", 1)], "key string, count long"
    )
    current = spark.createDataFrame([("APPL ", 2.5), ("appl", 1.5), ("STRASSE", 3.0), ("X", 1.0)], "key string, leverage double")
    assert sorted(tuple(r) for r in symbol_variants(totals, current).collect()) == [
        ("APPL", "APPL", 5, None),
        ("APPL", "APPL ", 0, 2.5),
        ("APPL", "appl", 2, 1.5),
        ("APPL", "ＡＰＰＬ", 1, None),
        ("STRASSE", "STRASSE", 0, 3.0),
        ("STRASSE", "straße", 1, None),
    ]
    assert symbol_variants(totals.limit(0), current.limit(0)).count() == 0
