"""Tests for lab panel attribution repair and the pseudonymised research extract."""

import hmac

import pytest

from pulsefold.cli import main
from pulsefold.jobs.lab_privacy import (
    EXTRACT,
    SUBJECT_KEY,
    release_for_research,
    repair_attribution,
)
from pulsefold.queries.sql import build_statement
from pulsefold.sinks.forms import FormStore
from tests.builders import PEOPLE, after, make_panel, rows, table
from tests.comparison import assert_same_table, connect_duckdb

# Dummy secret, used only in tests.
SECRET = b"not a real secret"


def test_repair_attributes_each_panel_only_to_its_owner(spark, store):
    roster = [
        *[("moor", " CAI ", "Moor", "Moor")] * 2,
        ("married", "Ada", "Vale", "Ross"),
        ("shared", "Ben", "Ross", "Ross"),
        ("shared", " ", "Ross", "Ross"),
    ]
    reg_nos = ["moor", "married", "shared", "unlisted", None]
    panels_df = table(
        spark, "lab_panels", [make_panel(*args) for args in enumerate(reg_nos)]
    )
    people_df = table(spark, "people", PEOPLE)
    repair_attribution(store, panels_df, table(spark, "lab_roster"), people_df, "fix")
    actions_df = repair_attribution(
        store, panels_df, table(spark, "lab_roster", roster), people_df, "fix"
    )
    assert rows(actions_df, "reg_no", "user_id", "action") == [
        ("married", 1, "add"),
        ("married", 2, "withdraw"),
        ("moor", 3, "keep"),
        ("moor", 4, "withdraw"),
        ("shared", 2, "review"),
        ("unlisted", None, "review"),
    ]
    assert rows(store.read("Panel Persons"), "panel_id", "user_id") == [(0, 3), (1, 1)]
    assert store.read("audit/panels to review").count() == 2


def test_small_groups_have_age_suppressed_and_are_withheld_if_still_too_small(
    spark, tmp_path
):
    subjects = list(
        enumerate([("F", 2001), ("F", 2002), ("F", 1990), ("F", 1980), ("M", 2001)])
    )
    people = [
        (n, n, None, "A", f"S{n}", f"1-1-{birth_year}", "01/09/2020")
        for n, (_, birth_year) in subjects
    ]
    roster = [(f"R{n}", "A", f"S{n}", f"S{n}", sex) for n, (sex, _) in subjects]
    panels = [make_panel(n, f"R{n}", ferritin=str(n)) for n, _ in subjects]
    panels.append(make_panel(9, "R0", after(16 * 3600), crp="<0.5", gfr="haemolysed"))
    inputs = {"lab_panels": panels, "lab_roster": roster, "people": people}
    input_dfs = [table(spark, *entry) for entry in inputs.items()]
    options = {"secret": SECRET, "folder": str(tmp_path / "out"), "min_group": 2}

    release = release_for_research(
        *input_dfs, key_folder=str(tmp_path / "key"), **options
    )
    subject_codes = [
        hmac.new(SECRET, f"R{n}".encode(), "sha256").hexdigest() for n in range(4)
    ]
    assert (release.subjects, release.withheld) == (4, 1)
    assert set(rows(release.extract)) == {
        (subject_codes[0], "female", 20, 1, 0, "ferritin", 0, None),
        (subject_codes[0], "female", 20, 2, 1, "crp", 0.5, "<"),
        (subject_codes[1], "female", 20, 1, 0, "ferritin", 1, None),
        (subject_codes[2], "female", None, 1, 0, "ferritin", 2, None),
        (subject_codes[3], "female", None, 1, 0, "ferritin", 3, None),
    }
    with pytest.raises(ValueError, match="outside"):
        release_for_research(
            *input_dfs, key_folder=str(tmp_path / "out" / "key"), **options
        )


def test_extract_joined_to_subject_key_matches_sql(spark, data_dir, tmp_path, capsys):
    (tmp_path / "secret").write_bytes(SECRET)
    out_dir, key_dir, secret_path = (
        str(tmp_path / name) for name in ("out", "key", "secret")
    )
    main(
        [
            "research-extract",
            data_dir,
            out_dir,
            "--key-folder",
            key_dir,
            "--secret-file",
            secret_path,
        ]
    )
    assert "withheld" in capsys.readouterr().out

    extract_df = FormStore(spark, out_dir).read(EXTRACT, "current")
    reidentified_df = extract_df.join(
        FormStore(spark, key_dir).read(SUBJECT_KEY), "subject_code"
    )
    expected = connect_duckdb(data_dir).sql(
        build_statement("research_results_by_lab_number")
    )
    assert_same_table(
        reidentified_df["reg_no", *extract_df.columns[1:]].toArrow(),
        expected.to_arrow_table(),
    )
