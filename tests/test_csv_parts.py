"""Exports that arrive as folders of parts."""

from __future__ import annotations

import os

from tillroll.session import new_run_folder
from tillroll.sources.csv import land_exports, read_export_lines, read_transactions

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def _write(path: str, numbers: range) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "".join(f"{n},A,made up,{n},1/2/2024 10:00,1.5,7,Norway\n" for n in numbers))


def test_lines_are_numbered_across_the_parts_of_an_export(spark):
    root = new_run_folder(spark, "csv-parts")
    _write(f"{root}/2024/january.csv/part-00000.csv", range(1, 41))
    _write(f"{root}/2024/january.csv/part-00001.csv", range(41, 43))
    _write(f"{root}/2024/january.csv/part-00002.csv", range(43, 90))
    _write(f"{root}/2024/february.csv", range(1, 6))
    expected = [("2024/february.csv", n, n) for n in range(1, 6)] + [("2024/january.csv", n, n) for n in range(1, 90)]
    landed = land_exports(spark, root, f"{new_run_folder(spark, 'landed')}/lines")
    for lines in (read_export_lines(spark, root), landed):
        assert sorted(tuple(r) for r in lines.select("file_name", "line_number", "quantity").collect()) == expected
    assert read_transactions(spark, f"{root}/2024/january.csv").count() == 89
