"""Edges of the file formats and models, with expected values written out."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from termweave.functions.scores import parse_value
from termweave.sources.listing import readable_files
from termweave.sources.scorefiles import parse_lines, require_score_lines
from termweave.sources.weightstore import save_weights


def test_only_plain_infinities_are_values(spark):
    rows = spark.createDataFrame([("Infinity",), ("-Infinity",), ("+Infinity",), ("+1.5",)], "v string")
    assert [r[0] for r in rows.select(parse_value("v")).collect()] == [float("inf"), float("-inf"), 0.0, 1.5]


def test_malformed_line_fails_even_a_count(spark):
    lines = spark.createDataFrame([(1, "a#####b\t1"), (1, "junk")], "run_id int, line string")
    parsed = parse_lines(require_score_lines(lines), keep=("run_id",))
    for action in (parsed.count, parsed.select("run_id").collect):
        with pytest.raises(Exception, match="malformed score line: junk"):
            action()


def test_weights_are_not_saved_into_an_existing_folder(spark, scratch):
    weights = spark.createDataFrame([("a", 1, 1.0)], "term string, doc_id long, wf double")
    save_weights(weights, os.path.join(scratch, "new"), F.lit(1))
    with pytest.raises(FileExistsError):
        save_weights(weights, scratch, F.lit(1))
