"""Reading a file in splits must produce the same records as parsing it sequentially.

All CSV data here is synthetic, and much of it is intentionally malformed.
"""

import csv
import random
import re

import pytest

from landfall import cli
from landfall.operators.multiline import read_numbered_lines
from landfall.plans.ingestion import load_event_files
from landfall.sources.schemas import SESSIONS, SchemaMismatch
from landfall.sources.store import Store
from landfall.sources.tables import read_checked
from tests.support import collect_sorted_tuples

FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*))(,|\n|\Z)')
SECONDS_PATTERN = re.compile(r"|NaN|-?[0-9]+(\.[0-9]+)?")


def parse_record_at(text: str, offset: int) -> tuple[tuple, int] | None:
    """Return the values and end offset of the record at `offset`, or None if it is malformed."""
    fields = []
    while match := FIELD_PATTERN.match(text, offset):
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        offset = match.end()
        if match[3] != ",":
            if len(fields) != 6 or not SECONDS_PATTERN.fullmatch(fields[5]):
                return None
            seconds = None if fields[5] in ("", "NaN") else float(fields[5])
            return (*(field or None for field in fields[:5]), seconds), match.start(3)
    return None


def parse_sequentially(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return accepted records with their first and last line numbers, and rejected lines."""
    lines = text.split("\n")
    accepted = []
    rejected = []
    line_no, offset = 2, len(lines[0]) + 1
    while line_no <= len(lines):
        last_line_no = line_no
        end_offset = offset + len(lines[line_no - 1])
        if parsed := parse_record_at(text, offset):
            last_line_no = line_no + text.count("\n", offset, parsed[1])
            end_offset = parsed[1]
            accepted.append((line_no, last_line_no, *parsed[0]))
        elif lines[line_no - 1]:
            rejected.append((line_no, lines[line_no - 1]))
        line_no, offset = last_line_no + 1, end_offset + 1
    return accepted, rejected


def generate_random_csv(seed: int, line_count: int) -> str:
    plain = [
        "u,a,t,d,p,1",
        "u,a,t,d,p,1\r",
        "",
        'u,"a ""b""",t,d,p,NaN',
        'say ""hi""',
        "u,a",
    ]
    opening = ['u,"open', '"', 'u,a,t,d,"p', 'u,a,t,d,p,"1', 'u,5" disk,t,d,p,1']
    closing = [
        'end",t,d,p,2',
        'end",a,t,d,p,x',
        'end",3',
        '2"',
        'end","again',
        'end",d,p,4',
    ]
    # This line can end one valid record and start the next.
    ambiguous = ['a,b,c,d,",5'] * 4
    lines = random.Random(seed).choices(
        [*plain, *plain, *opening, *closing, *ambiguous], k=line_count
    )
    return "\n".join(['"a header that opens a quote', *lines])


def test_split_read_matches_sequential_parser(spark, tmp_path, configure, either_plan):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    distant_quotes = ["header", 'u,"stray', *['u,"a",t,d,p,1'] * 300, 'stray",t,d,p,1']
    long_field = ["header", 'u,"long', *["u,a,t,d,p,1", ""] * 150, 'field",t,d,p,1', ""]
    contents = {
        "large.csv": generate_random_csv(1, 4000),
        "in a/sub+folder é.csv": generate_random_csv(2, 200),
    }
    contents |= {
        "far.csv": "\n".join(distant_quotes),
        "long.csv": "\n".join(long_field),
        "empty.csv": "",
    }
    (tmp_path / "in" / "in a").mkdir(parents=True)
    for name, text in contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    accepted = load_event_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    quarantine = (
        Store(spark, f"{tmp_path}/out").read("quarantine").where("reason IS NOT NULL")
    )
    for index, actual in enumerate([accepted, quarantine.drop("reason")]):
        assert collect_sorted_tuples(actual) == [
            (name, *row)
            for name in sorted(contents)
            for row in parse_sequentially(contents[name])[index]
        ]
    assert accepted.where("first_line < last_line").count() > 100
    assert len(read_numbered_lines(spark, f"{tmp_path}/in/large.csv").inputFiles()) > 8


@pytest.mark.parametrize(
    "line_end, quoting", [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
)
def test_read_checked_supports_quoted_line_breaks(
    spark, tmp_path, configure, line_end, quoting
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    values = [
        "plain",
        "two\nlines",
        "\n",
        'a "b",\r\n\r\nc',
        "cr\ronly",
        " #x ",
        "u,a,,,,1\n" * 3,
    ]
    rng = random.Random(3)
    rows = [(f"u{n:03}", *rng.choices(values, k=3), None, n / 4) for n in range(200)]
    with open(path := tmp_path / "sessions.csv", "w", newline="") as file:
        writer = csv.writer(file, quoting=quoting)
        for row in [
            (*SESSIONS.names, "un.declared"),
            *((*row, "x\ny") for row in rows),
        ]:
            writer.writerow(row)
            file.seek(file.tell() - 2)
            file.write(line_end)
        file.truncate()
    assert collect_sorted_tuples(read_checked(spark, str(path), SESSIONS)) == rows

    (tmp_path / "other.csv").write_text(",".join(reversed(SESSIONS.names)))
    with pytest.raises(SchemaMismatch, match="different headers"):
        read_checked(spark, str(tmp_path), SESSIONS)


def test_unclosed_quote_fails_read_checked_but_is_quarantined_on_load(
    spark, tmp_path, capsys
):
    path = tmp_path / "sessions.csv"
    path.write_text(",".join(SESSIONS.names) + '\nu,"a,t,d,p,1\nu,a,t,d,p,1\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_checked(spark, str(path), SESSIONS).collect()
    cli.main(["load-events", str(path), "--output", f"{tmp_path}/out"])
    assert capsys.readouterr().out == "1 events accepted, 1 lines in quarantine\n"
    quarantine = Store(spark, f"{tmp_path}/out").read("quarantine")
    assert collect_sorted_tuples(quarantine) == [
        ("sessions.csv", 2, 'u,"a,t,d,p,1', "broken quoting")
    ]
