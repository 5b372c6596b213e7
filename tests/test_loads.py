"""Test ingestion, validation and incremental loads."""

import csv
import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from sectorcast import schemas
from sectorcast.loads import ingest, validation
from sectorcast.sources.export import parse_export
from sectorcast.sources.tables import read_table
from tests.builders import make_df
from tests.support import assert_same_rows, collect_rows

VALID_LINE = "A1 1,2024-03-31,2024-03-31 01:30:00,9.5,-1,8,0,100,200,1,Fog,2,Mist,3,10,4,20,POINT(1 2)"


def make_line_with_field(index, text):
    fields = VALID_LINE.split(",")
    fields[index] = text
    return ",".join(fields)


def parse_field(text, data_type):
    if data_type == schemas.TEXT:
        return text
    if data_type in (schemas.DATE, schemas.TIME):
        timestamp = datetime.fromisoformat(text)
        value = timestamp.date() if data_type == schemas.DATE else timestamp
        assert str(value) == text
    elif data_type == schemas.POINT:
        wkt_match = re.fullmatch(r"POINT\((\S+) (\S+)\)", text)
        coordinates = (
            wkt_match.groups() if wkt_match else json.loads(text)["coordinates"]
        )
        value = list(map(float, coordinates))
    elif data_type == schemas.INT:
        value = int(text)
        assert text.lstrip("-").isdigit() and -(2**31) <= value < 2**31
    else:
        value = Decimal(text)
        assert set(text) <= set("-.0123456789")
        assert abs(value) < 10_000 and value.as_tuple().exponent >= -2
    return value


def parse_line(line):
    """Parse a line with Python's CSV reader and return its load status and field values."""
    try:
        # csv.reader would treat a trailing newline as the record terminator and strip it.
        assert line and not line.endswith("\n")
        fields = zip(next(csv.reader([line], strict=True)), schemas.DAILY, strict=True)
        *values, point = [
            parse_field(text, f.dataType) if text else None for text, f in fields
        ]
    except (AssertionError, ArithmeticError, ValueError, csv.Error):
        return "rejected", *[None] * 19
    return "loaded", *values, *(point or [None, None])


def test_ingestion_matches_python_csv_reader(spark, sample_dir):
    expected = [
        (line_id, *parse_line(line))
        for line_id, _, line in collect_rows(
            read_table(spark, sample_dir, "daily_export")
        )
        if not (line or "").startswith("PC_SECT,")
    ]
    assert {row[1] for row in expected} == {"loaded", "rejected"}
    assert_same_rows(ingest.run_ingest_daily_export(spark, sample_dir), expected)


def test_arbitrary_text_round_trips_through_csv_export(spark):
    rng = random.Random(2)
    alphabet = [
        '"',
        ",",
        " ",
        "\\",
        "#",
        "\t",
        "\n",
        "\r",
        "\0",
        "a",
        "é",
        "\N{CYCLONE}",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2000)]
    fields = [
        '"' + t.replace('"', '""') + '"' if set(t) & set('",') else t for t in texts
    ]
    lines = [
        (i, "made_up.csv", make_line_with_field(0, field))
        for i, field in enumerate(fields)
    ]
    valid_df = parse_export(make_df(spark, "daily_export", lines)).filter("is_sound")
    assert_same_rows(valid_df.select("line_id", "pc_sect"), list(enumerate(texts)))
