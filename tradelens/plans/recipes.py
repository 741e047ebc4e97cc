"""Reports that users describe as data and run over folders of text files.

A recipe names a folder, the character between fields, the fields that must hold
given texts, a key field and a measured field.  In a file, recipes are a JSON list:

    [{"name": "chile_imports", "folder": "landed", "sep": ";", "key": 10, "measured": 6,
      "equal": {"1": "Chile", "5": "Import"}}]
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import equals_exact, field, parse_number, split_fields
from tradelens.session import fresh_path
from tradelens.sources.reports import require_new_folder, write_report
from tradelens.sources.tables import read_text_lines, write_table


@dataclass(frozen=True)
class Recipe:
    """One report.  Fields are counted from 1; those in ``equal`` must hold just that text."""

    name: str
    folder: str
    key: int
    measured: int
    sep: str = ";"
    equal: Mapping[int, str] = dc_field(default_factory=dict)

    def __post_init__(self) -> None:
        if min(self.key, self.measured, *self.equal) < 1:
            raise ValueError(f"{self.name}: fields are counted from 1")
        if not self.name or self.name.startswith((".", "_")) or "/" in self.name:
            raise ValueError(f"a report's name must do as a folder's: {self.name!r}")


def read_recipes(path: str) -> list[Recipe]:
    """Recipes from a JSON file."""
    with open(path, encoding="utf-8") as file:
        return [Recipe(**{**r, "equal": {int(k): v for k, v in r.get("equal", {}).items()}}) for r in json.load(file)]


def recipe_reports(lines: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """recipe, key, n, total and average over ``lines`` (column value), for recipes with
    one separator.

    A line counts where it has the key field and a number in the measured field.
    It is split once, adds a row to each recipe that admits it, and all recipes are
    aggregated together.
    """
    (sep,) = {r.sep for r in recipes}
    # Behind a generator the fields are not split again for each recipe.
    fields = lines.select(F.inline(F.array(F.struct(split_fields("value", sep).alias("fields")))))

    def entry(recipe: Recipe) -> Column:
        admitted = field("fields", recipe.key).isNotNull()
        for position, text in recipe.equal.items():
            admitted = admitted & equals_exact(field("fields", position), text)
        return F.when(admitted, F.struct(F.lit(recipe.name).alias("recipe"), field("fields", recipe.key).alias("key"),
                                         parse_number(field("fields", recipe.measured)).alias("measured")))
    rows = fields.select(F.inline(F.filter(F.array(*map(entry, recipes)), lambda e: e["measured"].isNotNull())))
    return rows.groupBy("recipe", "key").agg(
        F.count("*").alias("n"), F.sum("measured").alias("total"), F.avg("measured").alias("average"))


def user_defined_reports_job(spark: SparkSession, tables_dir: str | None = None, recipes: Sequence[Recipe] = (),
                             output: str | None = None, n_files: int | None = None) -> DataFrame:
    """Run ``recipes`` over their folders of text files, which lie in ``tables_dir`` if given.

    Each folder is read once for all its recipes.  Every report becomes a folder of
    ``output`` with lines ``key<TAB>average``, ascending by key, in ``n_files`` files
    (None: by size).  An existing ``output`` is refused before anything is read.
    Returns the rows of all reports.
    """
    if not recipes or len({r.name for r in recipes}) < len(recipes):
        raise ValueError("give at least one recipe, each with a name of its own")
    output = output or fresh_path(spark, "user_defined_reports")
    require_new_folder(spark, output)
    sources: dict[tuple[str, str], list[Recipe]] = {}
    for recipe in recipes:
        sources.setdefault((recipe.folder, recipe.sep), []).append(recipe)
    reports = None
    for (folder, _), own in sources.items():
        found = recipe_reports(read_text_lines(spark, os.path.join(tables_dir or "", folder)), own)
        reports = found if reports is None else reports.unionByName(found)
    reports = write_table(reports, fresh_path(spark, "recipe_rows"))
    for recipe in recipes:
        write_report(reports.where(F.col("recipe") == recipe.name), f"{output}/{recipe.name}", "key", "average", n_files)
    return reports
