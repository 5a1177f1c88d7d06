"""CSV records with line breaks in quoted fields, in files cut at many places; the texts are made up."""

import csv
import io
import random

import pytest
from pyspark.sql import types as T
from tabforge.sources.records import STAYS_OPEN, records_of_files

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.StringType()), T.StructField("u", T.StringType())])


def made_up_rows(n):
    draw = random.Random(9)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "é b", "k,t,u\n1,x,y\n", " ", '","', "5\" pipe", "🙂"]
    return [(i, "x" + "".join(draw.choices(parts, k=draw.choice([0, 1, 3, 12, 80]))) + "x", draw.choice([None, "plain", '"'])) for i in range(n)]


def test_signs_in_plain_fields_open_nothing(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,t,u\r\n1,5" pipe,b\r\n2,"two\r\nlines",c\r\n\r\n3,,"last"', newline="")
    rows = records_of_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "k,t,u"), (2, '1,5" pipe,b'), (3, '2,"two\r\nlines",c'), (5, ""), (6, '3,,"last"')]
    with pytest.raises(FileNotFoundError):
        records_of_files(spark, str(tmp_path / "absent"))


def test_states_equal_those_of_a_csv_reader():
    draw = random.Random(1)
    for _ in range(3000):
        line = "".join(draw.choices('",ab', k=draw.randrange(12)))
        for inside in (False, True):
            # A line left open swallows the next one, so the reader then finds a single record.
            text = ('"' if inside else "") + line + "\nend"
            records = list(csv.reader(io.StringIO(text, newline="")))
            assert (STAYS_OPEN[inside].fullmatch(line) is not None) == (len(records) == 1), (line, inside)
