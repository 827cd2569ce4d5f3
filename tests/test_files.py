"""Raw JSON-lines basket files: reading, loading, and streaming them as they land."""

import os

from helpers import utc
from salestally.sources import files

POINTS = "measurement STRING, item STRING, time TIMESTAMP, quantity BIGINT"

# Made up for the tests: Windows line ends, a blank line, a bad line, an empty basket and items bought several times.
FILE_A = (
    '{"id": 5012, "products": []}\r\n\r\n{"products": [8800, 8800, 8800, 150], "id": 77}\r\n'
    '{"id": 640, "products": [2]}\r\n{"Id": null, "products": [150, 31, 2, 9, 8800]}\r\n{"id": 77, "products": [31]}\r\n'
)
FILE_B = '{"Id": 7, "products": [7, 7]}\n{bad\n'
FILE_C = '{"products": [9, 64]}\n'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_read_basket_files_gives_one_row_per_line(spark, scratch):
    write(f"{scratch}/land/a/20190207_transactions.json", FILE_A)
    write(f"{scratch}/land/b/20190208_transactions.json", FILE_B)
    lines = files.read_basket_files(spark, [f"{scratch}/land/a", f"{scratch}/land/b"])
    assert lines.columns == ["source_file", "value", "landed_at"]
    rows = lines.collect()
    assert len(rows) == 8
    assert {r["source_file"].rsplit("/", 1)[1] for r in rows} == {"20190207_transactions.json", "20190208_transactions.json"}
    assert sorted(r["value"] for r in rows if r["source_file"].endswith("20190207_transactions.json"))[0] == ""
    assert all(r["landed_at"] is not None for r in rows)
