from kerbline.inputs import load_pings
from kerbline.operators.cleaning import clean_text, to_clean_pings, to_typed
from tests.comparison import assert_same_rows
from tests.samples import make_ping, make_raw_pings_df


def test_cleaning_is_idempotent(spark, awkward_tables):
    cleaned_df = clean_text(load_pings(spark, awkward_tables))
    assert_same_rows(clean_text(cleaned_df), cleaned_df)


def test_fingerprint_deduplication_matches_full_text_deduplication(
    spark, awkward_tables
):
    raw_df = load_pings(spark, awkward_tables)
    assert_same_rows(to_clean_pings(raw_df), to_typed(clean_text(raw_df)))


def test_deduplication_respects_field_boundaries(spark):
    splits = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("ab", ""),
        ("a", "b"),
        (None, "ab"),
        ("b", "a"),
    ]
    raw_df = make_raw_pings_df(
        spark, [make_ping(timeframe=left, operator=right) for left, right in splits]
    )
    assert to_clean_pings(raw_df).count() == len(splits)


def test_deduplication_ignores_null_vs_empty_and_file_name_but_not_formatting(spark):
    duplicates = [
        make_ping(block_id=""),
        make_ping(block_id=None),
        make_ping(block_id="", file_name="later.csv"),
    ]
    assert (
        to_clean_pings(
            make_raw_pings_df(
                spark, [*duplicates, make_ping(block_id="", line_id="0747")]
            )
        ).count()
        == 2
    )
