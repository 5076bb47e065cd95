from sessioncast.naming import deduplicate_names, plain_name, quote, text_literal

SPECIAL_CHARACTER_STRINGS = [
    "a.b",
    "back`tick",
    "it's",
    "back\\slash",
    "春",
    "${name}",
    "a b",
]


def test_text_literal_preserves_special_characters(spark):
    values = [*SPECIAL_CHARACTER_STRINGS, ""]
    assert list(spark.range(1).selectExpr(*map(text_literal, values)).first()) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    df = (
        spark.range(1)
        .selectExpr(*map(str, range(len(SPECIAL_CHARACTER_STRINGS))))
        .toDF(*SPECIAL_CHARACTER_STRINGS)
    )
    assert (
        df.select(*map(quote, SPECIAL_CHARACTER_STRINGS)).columns
        == SPECIAL_CHARACTER_STRINGS
    )


def test_sanitized_names_are_deduplicated_case_insensitively():
    sanitized_names = map(
        plain_name, ["(not set)", "Not Set", "not_set_2", "", "春", "id"]
    )
    assert deduplicate_names(sanitized_names, taken=["ID"]) == [
        "not_set",
        "Not_Set_2",
        "not_set_2_2",
        "blank",
        "blank_2",
        "id_2",
    ]
