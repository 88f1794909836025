"""Every job with an equivalent SQL statement returns exactly what the SQL
returns in DuckDB, on the regular tables and on the table copy with nulls,
repeated rows and repeated keys."""

import pytest

from tables import data_dir, duck, rows_of, sql_rows
from plantcast.jobs import events, report, wear

PAIRS = [(mod, name) for mod in (events, report, wear) for name in dir(mod)
         if name.isupper() and name.endswith("_SQL") and not name.startswith("SQL_")
         and getattr(getattr(mod, name[:-4].lower(), None), "__module__", None) == mod.__name__]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,const", PAIRS, ids=[c for _, c in PAIRS])
def test_matches_sql(spark, dataset, mod, const):
    base = data_dir(dataset)
    job = getattr(mod, const[:-4].lower())
    df = job(spark, base)
    cols, expected = sql_rows(duck(base), getattr(mod, const))
    assert df.columns == cols
    assert rows_of(df) == expected


def test_pairs_found():
    assert len(PAIRS) >= 30
