"""The text dump loader against a plain character-by-character reading."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from schemaward.jobs import warehouse
from schemaward.sources.dump import load_clock_dump


def _fields(line):
    fields, text, raw, i = [], "", "", 0
    while i < len(line):
        c = line[i]
        if c == "\t":
            fields.append(None if raw == "\\N" else text)
            text = raw = ""
        elif c == "\\":
            i += 1
            if i == len(line):
                return None
            text += {"t": "\t", "n": "\n", "0": "\0"}.get(line[i], line[i])
            raw += "\\" + line[i]
        else:
            text, raw = text + c, raw + c
        i += 1
    return [*fields, None if raw == "\\N" else text]


def _typed(line):
    """The row a line stands for, or None where it does not fit."""
    fields = _fields(line)
    if fields is None or len(fields) != 6:
        return None
    entry, badge, year, balance, logged, remark = fields
    row = []
    for text, most in ((entry, 2**64 - 1), (badge, 2**32 - 1)):
        if text is not None and not (re.fullmatch("[0-9]+", text) and int(text) <= most):
            return None
        row.append(text and int(text))
    if year is not None and not (re.fullmatch("[0-9]{4}", year) and (year == "0000" or 1901 <= int(year) <= 2155)):
        return None
    row.append(year and int(year))
    if balance is not None:
        m = re.fullmatch("(-?)([0-9]{2,3}):([0-5][0-9]):([0-5][0-9])", balance)
        seconds = m and int(m[2]) * 3600 + int(m[3]) * 60 + int(m[4])
        if not m or seconds > 838 * 3600 + 59 * 60 + 59:
            return None
        balance = -seconds if m[1] else seconds
    if logged is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", logged):
            return None
        try:
            logged = dt.datetime.fromisoformat(logged if "." not in logged else logged.ljust(26, "0"))
        except ValueError:
            return None
    return (*row, balance, logged, remark)


# Lines made up for the test.
LINES = [
    "1\t2\t2020\t10:00:00\t2024-01-02 03:04:05.5\tfine",
    "18446744073709551615\t4294967295\t0000\t-838:59:59\t\\N\ta\\tb\\\tc\\\nd\\\\N",
    "18446744073709551616\t1\t2020\t10:00:00\t\\N\tx",
    "1\t1\t1900\t10:00:00\t\\N\tx",
    "1\t1\t2020\t839:00:00\t\\N\tx",
    "1\t1\t2020\t10:00:00\t2024-02-30 00:00:00\tx",
    "1\t1\t2020\t10:00:00\t\\N\tx\\",
    "1\t1\t2020\t10:00:00\t\\N",
    "1\t1\t2020\t10:00:00\t\\N\t",
    "\\N\t\\N\t\\N\t\\N\t\\N\t\\N",
    "1\n\t1\t2020\t10:00:00\t\\N\tx",
    "",
]


def _compare(lines, rows, unfit):
    expected = {n: _typed(line) for n, line in lines.items()}
    assert {r[0]: tuple(r[1:]) for r in rows} == {n: r for n, r in expected.items() if r is not None}
    assert dict(map(tuple, unfit)) == {n: lines[n] for n, r in expected.items() if r is None}


def test_made_up_lines(spark, scratch):
    table = spark.createDataFrame(list(enumerate(LINES)), "record_no long, line string")
    rows = load_clock_dump(table, f"{scratch}/unfit").collect()
    _compare(dict(enumerate(LINES)), rows, spark.read.parquet(f"{scratch}/unfit").collect())
    assert isinstance(rows[0].entry_id, Decimal)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_dump(spark, data_root, scratch, folder):
    table = warehouse.read(spark, os.path.join(data_root, folder), "clock_dump")
    rows = load_clock_dump(table, f"{scratch}/unfit").collect()
    _compare(dict(map(tuple, table.collect())), rows, spark.read.parquet(f"{scratch}/unfit").collect())
