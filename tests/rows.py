"""Small raw tables built by the tests (made-up rows, not real data)."""

from datetime import datetime

from spokewise.entities import BIKES, RENTALS, RIDERS, STATIONS

LOAD = datetime(2024, 4, 1, 3, 0)


def raw_rows(spark, entity, rows, loaded_at=LOAD, source=None):
    """Raw string rows of ``entity``; each row is a dict of business columns,
    optionally with its own _loaded_at / _source_file / _row_number."""
    source = source or f"{entity.name}/master/{entity.name}_master_00.csv"
    data = []
    for i, r in enumerate(rows, start=1):
        values = [r.get(c) for c in entity.names]
        data.append((*values, r.get("_loaded_at", loaded_at), r.get("_source_file", source),
                     r.get("_row_number", i)))
    return spark.createDataFrame(data, entity.raw_schema())


def rentals(spark, rows, **kw):
    return raw_rows(spark, RENTALS, rows, **kw)


def bikes(spark, rows, **kw):
    return raw_rows(spark, BIKES, rows, **kw)


def stations(spark, rows, **kw):
    return raw_rows(spark, STATIONS, rows, **kw)


def riders(spark, rows, **kw):
    return raw_rows(spark, RIDERS, rows, **kw)
