"""Small hand-made tables for edge cases (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

ITEMS_DDL = (
    "itemnum STRING, description STRING, rotating BIGINT, lottype STRING, "
    "capitalized BIGINT, msdsnum BIGINT, outside BIGINT, load_date DATE"
)

D = dt.date
# Ten rows on 2024-01-15 (the slice), one the day before and one the day after.
ITEM_ROWS = [
    ("A100", "Pump", 1, "LOT", 1, 800, 0, D(2024, 1, 15)),
    ("A100", "Spare", 0, "LOT", 0, 1000, 0, D(2024, 1, 15)),
    ("A100", "", 0, "NOLOT", 0, 799, 1, D(2024, 1, 15)),
    ("B20", "   ", -1, "NOLOT", 0, 1001, 0, D(2024, 1, 15)),
    ("C3000", None, None, "LOT", 1, None, 0, D(2024, 1, 15)),
    (None, "\t", 1, None, 0, None, 1, D(2024, 1, 15)),
    (None, "Valve", 1, "LOT", 0, 900, 0, D(2024, 1, 15)),
    ("xD400y", "Seal", 2, "LOT", 0, 900, 0, D(2024, 1, 15)),
    ("E500", "Belt", 1, "LOT", 0, 850, 0, D(2024, 1, 15)),
    ("F600", "Hose", 1, "NOLOT", 1, 950, 0, D(2024, 1, 15)),
    ("E500", "Belt", 1, "LOT", 0, 5, 0, D(2024, 1, 14)),
    ("G700", "Gear", 1, "LOT", 0, None, 0, D(2024, 1, 16)),
]
AS_OF = D(2024, 1, 15)


def items(spark):
    return spark.createDataFrame(ITEM_ROWS, ITEMS_DDL)
