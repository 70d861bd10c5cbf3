"""CSV seeds: quoting, missing values and malformed lines. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from windowmart.sources.seeds import load_seed

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("note", T.StringType())])


def _load(spark, tmp_path, lines: str):
    (tmp_path / "seed.csv").write_text("id,name,note\n" + lines, encoding="utf-8")
    return [tuple(r) for r in load_seed(spark, str(tmp_path / "seed.csv"), SCHEMA).orderBy("id").collect()]


def test_quoted_empty_text_is_not_missing(spark, tmp_path):
    lines = '1,"",\n2,,""\n3," a, ""b""","two\nlines"\n,x,y\n'
    assert _load(spark, tmp_path, lines) == [(None, "x", "y"), (1, "", None), (2, None, ""), (3, ' a, "b"', "two\nlines")]


@pytest.mark.parametrize("line", ["1,a\n", "1,a,b,c\n", "one,a,b\n"])
def test_malformed_line_fails_the_load(spark, tmp_path, line):
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ"):
        _load(spark, tmp_path, "7,fine,row\n" + line)
