"""The cleaning rules, on hand-made rows. The damaged names and cells are made up for the tests."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    AS_OF,
    create_feed_df,
    create_df,
    create_validated_feed,
    values,
)
from touchline.errors import MissingColumnsError
from touchline.feed import audits, cleaning, quarantine
from touchline.functions.dates import season_label
from touchline.sources.tables import read_table, create_small_dataframe, table_path


def clean_cell_values(
    spark, column: str, raw_values: list, fixes=None, as_of=AS_OF
) -> dict:
    """Map each raw value to its cleaned value, omitting values whose rows are dropped."""
    feed_df = create_feed_df(spark, *({column: raw_value} for raw_value in raw_values))
    clean_df = cleaning.clean_matches(
        feed_df, fixes or cleaning.get_known_name_fixes(spark), as_of
    )
    return {
        raw_values[row_id - 1]: value
        for row_id, value in values(clean_df, "row_id", column)
    }


def test_team_names_are_trimmed_and_fixed_only_on_exact_match(spark):
    expected = {
        "\tAsh\xa0": "Ash",
        "  ": "",
        " NA": "NA",
        "Ash  Vale": "Ash  Vale",
        " Preussen Munster": "Preußen Münster",
        "PreuÃŸen MÃ¼nster": "Preußen Münster",
        "KingÂ’s Lynn": "King's Lynn",
        "Preussen Munster II": "Preussen Munster II",
    }
    assert (
        clean_cell_values(spark, "home_team", [*expected, "NA", "", None]) == expected
    )


def test_name_fixes_are_not_applied_transitively(spark):
    fixes = create_df(
        spark,
        "team_name_fixes",
        [{"bad_name": "a", "good_name": "b"}, {"bad_name": "b", "good_name": "c"}],
    )
    assert clean_cell_values(spark, "away_team", ["a", "b"], fixes) == {
        "a": "b",
        "b": "c",
    }


def test_goals_must_be_non_negative_numbers(spark):
    expected = {"0": 0.0, "-0": 0.0, " +01 ": 1.0, "2.5": 2.5}
    assert (
        clean_cell_values(
            spark, "ft_home_goals", [*expected, "-1", "-0.4", "1e1", "3.", "\t1", "two"]
        )
        == expected
    )


def test_dates_must_be_valid_and_not_after_as_of_date(spark):
    expected = {
        "2020-1-5": date(2020, 1, 5),
        "2021-06-30": date(2021, 6, 30),
        "1678-01-01": date(1678, 1, 1),
    }
    invalid_dates = [
        "2021-07-01",
        "31/12/2019",
        "2021-02-29",
        "2020-01-05 10:00",
        "1677-12-31",
        "2020-01",
    ]
    assert (
        clean_cell_values(
            spark, "match_date", [*expected, *invalid_dates], as_of=date(2021, 6, 30)
        )
        == expected
    )


def test_missing_columns_are_listed_in_error(spark, tmp_path):
    incomplete_df = create_feed_df(spark, {}).drop("ft_result", "away_red")
    with pytest.raises(MissingColumnsError, match="away_red, ft_result"):
        cleaning.clean_matches(
            incomplete_df, cleaning.get_known_name_fixes(spark), AS_OF
        )
    incomplete_df.write.parquet(table_path(str(tmp_path), "raw_matches"))
    with pytest.raises(MissingColumnsError, match="away_red, ft_result"):
        read_table(spark, str(tmp_path), "raw_matches")


def test_deduplication_keeps_entire_first_valid_row_and_rounds_half_away_from_zero(
    spark,
):
    feed_df = create_feed_df(
        spark,
        {"home_shots": "many"},
        {
            "home_shots": "3.0",
            "away_shots": "2.5",
            "home_fouls": "-2.5",
            "home_elo": "1500.005",
            "home_red": "n/a",
        },
        {
            "home_red": "1",
            "division_name": "D2",
            "match_date": "2024-3-2",
            "home_team": " Ash",
        },
    )
    deduplicated_df = cleaning.first_wins_matches(
        feed_df, cleaning.get_known_name_fixes(spark), AS_OF
    )
    columns = (
        "row_id",
        "copies",
        "home_shots",
        "away_shots",
        "home_fouls",
        "home_elo",
        "home_red",
    )
    assert values(deduplicated_df, *columns) == [
        (2, 2, 3, 3, -3, Decimal("1500.01"), None)
    ]


def test_reports_each_column_limit_violation(spark):
    feed_df = create_feed_df(
        spark,
        {"division_name": "NA", "ht_result": " H"},
        {
            "home_elo": "99999.995",
            "away_elo": "99999.994",
            "home_shots": "2147483647.5",
            "away_shots": "2147483647.4",
        },
        {"home_red": "1|2"},
        {"home_red": "junk", "ft_result": None},
    )
    assert values(
        audits.find_column_limit_violations(
            feed_df, cleaning.get_known_name_fixes(spark), AS_OF
        )
    ) == [
        (1, "division_name", "missing", None),
        (1, "ht_result", "too_long", " H"),
        (2, "home_elo", "out_of_range", "99999.995"),
        (2, "home_shots", "out_of_range", "2147483647.5"),
        (3, "home_red", "not_number", "1|2"),
    ]


def test_validation_counts_rejected_rows_and_quarantines_raw_values_idempotently(
    spark, store
):
    result = create_validated_feed(
        spark,
        {},
        {"ft_result": "NA", "ft_home_goals": "-1", "home_team": " Ash "},
        {"ft_home_goals": "-1", "match_date": "soon"},
        {"division_name": "LONG1"},
    )
    assert result.dropped == {
        "null_critical": 1,
        "bad_goals": 1,
        "bad_date": 0,
        "column_limit": 1,
    }
    missing = result.missing_cells()
    assert (
        result.received,
        missing["ft_result"],
        missing["home_red"],
        missing["match_date"],
    ) == (4, 1, 4, 0)
    quarantine.write_rejected_and_loadable_rows(store, result)
    quarantine.write_rejected_and_loadable_rows(store, result)
    assert values(store.read(quarantine.LOADABLE_ROWS_TABLE), "row_id") == [(1,)]
    assert values(
        store.read(quarantine.FEED_ROWS_TABLE),
        "row_id",
        "reason",
        "home_team",
        "match_date",
        "ft_result",
    ) == [
        (2, "null_critical", " Ash ", "2024-03-02", "NA"),
        (3, "bad_goals", "Ash", "soon", "H"),
        (4, "column_limit", "Ash", "2024-03-02", "H"),
    ]


def test_season_labels(spark):
    cases = [
        ("AUG_MAY", date(2000, 6, 30), "1999-00"),
        ("AUG_MAY", date(2000, 7, 1), "2000-01"),
        ("AUG_MAY", date(2020, 6, 30), "2019-20"),
        ("AUG_MAY", date(2020, 7, 31), "2019-20"),
        ("AUG_MAY", date(2020, 8, 1), "2020-21"),
        ("AUG_MAY", date(2021, 7, 1), "2021-22"),
        ("CALENDAR", date(2020, 7, 15), "2020"),
    ]
    dates_df = create_small_dataframe(
        spark, [case[:2] for case in cases], "season_style string, day date"
    )
    assert values(dates_df.withColumn("season", season_label("day"))) == cases
