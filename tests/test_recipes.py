"""User-defined reports over small folders of text files."""

from __future__ import annotations

import glob
import json
import math

import pytest

from tests.conftest import assert_same_rows
from tradelens import cli
from tradelens.plans.recipes import Recipe, read_recipes, user_defined_reports_job

#: Made up, with trailing empty fields, quotes and odd numbers.
FULL = ["Chile;Import;10;x", "Chile;Import; 0x1.8p1 ;x", "Chile;Export;7;x", " Chile;Import;7;x", "Chile;Import;n/a;x", "Chile;Import;5;;",
        'Chile;Import;1e1;"x"', "", ";;;", "Peru;Import;Infinity;y", "Peru;Import;-Infinity;y", "Peru;Import;4f;", "Chile;Import;10;x"]
SHORT = ["2,a", "3,b", "NaN,b", "nan,a", "-.5d,a"]
RECIPES = [{"name": "imports", "folder": "full", "key": 4, "measured": 3, "equal": {"1": "Chile", "2": "Import"}},
           {"name": "by_country", "folder": "full", "key": 1, "measured": 3},
           {"name": "short", "folder": "short", "sep": ",", "key": 2, "measured": 1}]
WANT = [("imports", "x", 3, 23.0, 23 / 3), ("imports", '"x"', 1, 10.0, 10.0),
        ("by_country", "Chile", 6, 45.0, 7.5), ("by_country", " Chile", 1, 7.0, 7.0), ("by_country", "Peru", 3, math.nan, math.nan),
        ("short", "a", 2, 1.5, 0.75), ("short", "b", 2, math.nan, math.nan)]


@pytest.fixture()
def landed(tmp_path):
    for folder, lines in (("full", FULL), ("short", SHORT)):
        (tmp_path / folder).mkdir()
        for i in range(2):
            (tmp_path / folder / f"{i}.txt").write_text("".join(f"{line}\n" for line in lines[i::2]))
    (tmp_path / "recipes.json").write_text(json.dumps(RECIPES))
    return tmp_path


def test_recipes_from_a_file(spark, landed):
    recipes, output = read_recipes(str(landed / "recipes.json")), str(landed / "out")
    assert_same_rows(user_defined_reports_job(spark, str(landed), recipes, output, n_files=1).collect(), WANT)
    (part,) = glob.glob(f"{output}/by_country/part-*")
    assert open(part, encoding="utf-8").read() == " Chile\t7.0\nChile\t7.5\nPeru\tNaN\n"
    with pytest.raises(FileExistsError):
        user_defined_reports_job(spark, str(landed), recipes, output)


def test_recipes_from_the_command_line(spark, landed):
    output = str(landed / "out")
    assert cli.main(["user_defined_reports", "--tables", str(landed), "--recipes", str(landed / "recipes.json"), "--output", output]) == 0
    assert sorted(r.value for r in spark.read.text(f"{output}/short").collect()) == ["a\t0.75", "b\tNaN"]


def test_bad_recipes_are_refused(spark, landed):
    for bad in ({"key": 0}, {"name": "../up"}, {"name": ""}):
        with pytest.raises(ValueError):
            Recipe(**{"name": "x", "folder": "full", "key": 1, "measured": 1, **bad})
    with pytest.raises(ValueError):
        user_defined_reports_job(spark, str(landed), [Recipe("x", "full", 1, 2), Recipe("x", "full", 2, 2)])
