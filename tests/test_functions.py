"""Tests for column expressions, evaluated on literals. All paths are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from backtrail.functions import labels, names, paths, times
from backtrail.functions.times import timestamp_literal

NOW = datetime(2024, 2, 1, 12)
RETENTION_CUTOFF = datetime(2024, 1, 16, 12)


@pytest.fixture
def value(spark):
    return lambda column: spark.sql("VALUES (1)").select(column).collect()[0][0]


@pytest.mark.parametrize(
    ("requested", "effective"),
    [
        (None, RETENTION_CUTOFF),
        (datetime(2024, 3, 1), RETENTION_CUTOFF),
        (datetime(2024, 1, 30), RETENTION_CUTOFF),
        (datetime(2024, 1, 16, 1), RETENTION_CUTOFF),
        (datetime(2024, 1, 15, 23, 59), datetime(2024, 1, 15, 23, 59)),
    ],
)
def test_retention_cutoff_uses_calendar_days(value, requested, effective):
    assert value(times.retention_cutoff_literal(NOW, requested)) == effective


def test_ticks_round_down_even_before_epoch(value):
    half_second_before = timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    assert (
        value(times.datetime_to_tick(timestamp_literal(RETENTION_CUTOFF)))
        == 1_705_406_400
    )
    assert value(times.datetime_to_tick(half_second_before)) == -1
    assert value(times.UNIX_SECONDS.day(lit(-1))) == date(1969, 12, 31)


def test_ticks_support_custom_epoch_and_unit(value):
    tick = times.datetime_to_tick(
        timestamp_literal(datetime(2000, 1, 1, 0, 1, 4)), datetime(2000, 1, 1), 5
    )
    assert value(tick) == 12


def test_time_arithmetic_ignores_session_timezone_dst(value):
    midnight = datetime(2024, 3, 10)
    skipped_hour = datetime(2024, 3, 10, 2, 30)
    assert (
        value(
            times.seconds_between(
                timestamp_literal(midnight), timestamp_literal(skipped_hour)
            )
        )
        == 9_000
    )
    assert (
        value(times.retention_cutoff_literal(datetime(2024, 3, 26, 2, 30)))
        == skipped_hour
    )


@pytest.mark.parametrize(
    ("name", "quoted"),
    [
        ("_a1", "_a1"),
        ("1a", "[1a]"),
        ("a]b", "[a]]b]"),
        ("é", "[é]"),
        ("", "[]"),
        ("a\n", "[a\n]"),
    ],
)
def test_quote_identifier(value, name, quoted):
    assert value(names.quote_identifier(lit(name))) == quoted


def test_normalize_name_only_lowercases_and_trims_trailing_spaces(value):
    assert value(names.normalize_name(lit(" DÉPÔT\t  "))) == " dépôt\t"


@pytest.mark.parametrize(
    ("given", "letter"), [("l ", "L"), ("q", "Q"), (" D", None), ("ı", None)]
)
def test_normalize_backup_type(value, given, letter):
    assert value(labels.normalize_backup_type(lit(given))) == letter


@pytest.mark.parametrize(
    ("path", "rules", "rewritten", "applied"),
    [
        ("\\\\Old\\A\\old.BAK", [("OLD", "new")], "\\\\new\\A\\new.BAK", 1),
        ("a.b aXb", [("a.b", "\\$1\\E")], "\\$1\\E aXb", 1),
        ("aaa", [("AA", "b"), ("ba", "c"), ("aaa", "never")], "c", 2),
        ("СКЛАД_ΟΔΟΣ", [("склад", "x"), ("οδοσ", "y")], "x_y", 2),
        ("same", [("", "x"), ("SAME", "same")], "same", 0),
        ("there", [("there", "back"), ("back", "there")], "there", 2),
        ("kept", [], "kept", 0),
        (None, [("a", "b")], None, 0),
    ],
)
def test_path_rewrites_are_literal_case_insensitive_and_ordered(
    value, path, rules, rewritten, applied
):
    result = value(paths.apply_path_rewrites(lit(path).cast("string"), rules))
    assert (result.path, result.rules_applied) == (rewritten, applied)


@pytest.mark.parametrize(
    ("path", "host"),
    [
        ("\\\\Vault\\x", "vault"),
        ("HTTPS://Blob/x", "blob"),
        ("\\\\.\\Tape", None),
        ("E:\\x", None),
    ],
)
def test_extract_storage_host(value, path, host):
    assert value(paths.extract_storage_host(lit(path))) == host
