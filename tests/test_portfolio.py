import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from oracle import assert_same
from tidemark.operators.identifiers import with_next_row
from tidemark.plans import portfolio as P
from tidemark.sources.tables import Tables, from_frames


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["status_transitions", "monthly_unpaid_portfolio"])
def test_report_matches_sql(spark, folder, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(P, name)(Tables(spark, folder)), folder, getattr(P, name.upper() + "_SQL"))


def test_transitions_sum_to_rows_minus_cases(spark, odd):
    log = Tables(spark, odd).bitacora.where("fecha is not null").select("proceso", "estado", "fecha").distinct()
    moves = P.status_transitions(Tables(spark, odd)).agg({"transiciones": "sum"}).first()[0]
    assert moves == log.count() - log.select("proceso").distinct().count()


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_next_row_across_partitions(spark, partitions):
    rows = [("a", i) for i in range(100)] + [("b", 5), ("c", 1), ("c", 2)]
    got = with_next_row(spark.createDataFrame(rows[::-1], "k string, i int"), "k", ["i"], ["i"], "after", partitions).collect()
    after = {(k, i): nxt[1] if nxt[0] == k else None for (k, i), nxt in zip(rows, rows[1:] + [(None, None)])}
    assert {(r.k, r.i): r.after and r.after.i for r in got} == after and len(got) == len(rows)


def test_portfolio_of_made_up_cases(spark):
    day = lambda text: dt.date.fromisoformat(text) if text else None
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    t = from_frames(spark, {
        "procesos": frame([(1, None, day("2020-01-31")), (2, day("2020-01-05"), None), (3, None, None), (4, day("2020-01-01"), None)],
                          "id long, fecradicac date, fechainic date"),
        "componentes": frame([(1, 1, Decimal(5), None), (1, 1, Decimal(-2), day("2020-02-29")), (2, 1, None, None), (2, 7, Decimal(1), day("2020-03-01")),
                              (3, 1, Decimal(9), None), (4, 1, Decimal(9), None)], "proceso long, divisa long, monto decimal(18,6), fecha date"),
        "divisas": frame([(1, "EUR")], "id long, nombre_es string"),
        "estados": frame([(1, P.PAID_STATUS), (2, "open")], "id long, nombre_es string"),
        "bitacora": frame([(1, 1, day("2020-03-31")), (1, 1, day("2020-03-31")), (4, 1, None), (9, 2, day("2020-04-02"))], "proceso long, estado long, fecha date")})
    got = {(str(r.fin_de_mes), r.divisa): (r.casos, r.saldo) for r in P.monthly_unpaid_portfolio(t).collect()}
    assert got == {("2020-01-31", "EUR"): (2, Decimal(5)), ("2020-02-29", "EUR"): (2, Decimal(3)), ("2020-03-31", "EUR"): (1, None),
                   ("2020-04-30", "EUR"): (1, None), ("2020-03-31", None): (1, Decimal(1)), ("2020-04-30", None): (1, Decimal(1))}


def test_bulk_and_repeated_cases_in_portfolio(spark, capsys):
    day, due = dt.date(2020, 1, 5), dt.date(2020, 2, 5)
    t = from_frames(spark, {
        "procesos": spark.createDataFrame([(i, day, None) for i in [*range(500), 499]], "id long, fecradicac date, fechainic date"),
        "componentes": spark.createDataFrame([(0, 1, Decimal(2), (None, day, due)[i % 3]) for i in range(900)] + [(i, 1, Decimal(i < 499), due) for i in range(1, 500)],
                                             "proceso long, divisa long, monto decimal(18,6), fecha date"),
        "divisas": spark.createDataFrame([(1, "EUR")], "id long, nombre_es string"),
        "estados": spark.createDataFrame([(1, P.PAID_STATUS)], "id long, nombre_es string"),
        "bitacora": spark.createDataFrame([(0, 2, due)], "proceso long, estado long, fecha date")})
    got = P.monthly_unpaid_portfolio(t)
    assert {(r.fin_de_mes.month, r.casos, r.saldo) for r in got.collect()} == {(1, 1, Decimal(1200)), (2, 500, Decimal(2298))}
    # Items are neither sorted nor held while they meet their cases.
    capsys.readouterr()
    got.explain()
    assert re.search(r"ShuffledHashJoin \[proceso#\d+L\], \[case_id#\d+L\], Inner, BuildRight", capsys.readouterr().out)
