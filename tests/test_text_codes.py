"""Tests that dictionary encoding is lossless, whether or not a string is in the dictionary."""

from hubloom.operators.text_codes import TextCodes


def round_trip(df, codes):
    shuffled_df = codes.encode(df).repartition(3)
    return shuffled_df.select(*map(codes.decoded, df.columns)).toDF(*df.columns)


def test_round_trip_preserves_frequent_rare_long_and_null_strings(spark):
    # Synthetic edge cases, including strings that contain the delimiter or invalid UTF-8 bytes.
    edge_cases = "array('', NULL, ' ', repeat('я', 200), concat('a', chr(31)), string(X'FF'), 'ОМСК')"
    town_expr = f"CASE id % 5 WHEN 0 THEN {edge_cases}[id % 7] WHEN 1 THEN string(id) ELSE 'Омск' END"
    extra_exprs = (f"concat('kind ', (id + {n}) % 9) AS `a.{n}`" for n in range(8))
    df = spark.range(8_000).selectExpr("id", f"{town_expr} AS town", *extra_exprs)

    codes = TextCodes.measure(df)
    assert len(codes.texts) == 9 and codes.texts["town"][0] == "Омск"
    assert len(codes.texts["town"]) < df.select("town").distinct().count()
    decoded_df = round_trip(df, codes)
    assert decoded_df.count() == 8_000 and df.exceptAll(decoded_df).isEmpty()


def test_unique_strings_and_empty_tables_are_not_encoded(spark):
    df = spark.range(8_000).selectExpr("md5(string(id)) AS token")
    assert TextCodes.measure(df).texts == TextCodes.measure(df.limit(0)).texts == {}
    assert sorted(round_trip(df, TextCodes({})).collect()) == sorted(df.collect())
