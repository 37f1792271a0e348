"""The collection portfolio over time: how cases move between statuses, and what is owed at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.identifiers import with_next_row
from tidemark.operators.relational import first_status_date
from tidemark.plans.collections import MONEY, PAID_STATUS, paid_predicate
from tidemark.sources.tables import Tables


def status_transitions(t: Tables) -> DataFrame:
    """Transitions, distinct cases and mean days for every pair of consecutive statuses of a case.

    Only dated log rows count, identical ones once; rows of one day follow
    the order of their status id.  A case's rows may span many tasks, and transitions are
    summed per case first, so a very long history costs no more than many short ones.
    """
    log = t.bitacora.select("proceso", "estado", "fecha").where("fecha is not null").distinct()
    moves = with_next_row(log, "proceso", ["fecha", "estado"], ["fecha", "estado"]).where("next is not null")
    per_case = (moves.groupBy("proceso", F.col("estado").alias("desde_id"), F.col("next.estado").alias("hasta_id"))
                     .agg(F.count(F.lit(1)).alias("n"), F.sum(F.datediff("next.fecha", "fecha")).alias("days")))
    pairs = per_case.groupBy("desde_id", "hasta_id").agg(
        F.sum("n").alias("transiciones"), F.count(F.lit(1)).alias("casos"), (F.sum("days") / F.sum("n")).alias("dias_promedio"))
    for role in ("desde", "hasta"):
        pairs = pairs.join(t.estados.select(F.col("id").alias(f"{role}_id"), F.col("nombre_es").alias(role)), f"{role}_id", "left")
    return pairs.select("desde_id", "desde", "hasta_id", "hasta", "transiciones", "casos", "dias_promedio")


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_unpaid_portfolio(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Unpaid cases and their balance per currency at every month's end, up to the latest log date's month.

    A case is unpaid from its start until the day before its first paid date;
    its items count from their own date on, undated ones from the start.  So each item counts at a
    run of month ends.  It adds its amount in the first month of the run and takes it back after
    the last; running sums over these changes give every balance, without a row per item and month.
    Cases without a start, and those whose paid rows all lack a date, are left out.

    Items stream past the cases of their part and are summed per currency and month at once, so a
    task holds neither sorted items nor a sum per case and month.
    """
    paid = first_status_date(t.bitacora.select("proceso", "estado", "fecha"), t.estados, paid_predicate(status))
    start = F.coalesce("fecradicac", "fechainic")
    cases = (t.procesos.select(F.col("id").alias("case_id"), start.alias("start")).where("start is not null")
              .join(paid, F.col("case_id") == paid.proceso, "left").where("proceso is null or first_date is not null")
              .select("case_id", month_number(F.col("start")).alias("opened"), month_number(F.col("first_date")).alias("closed"),
                      F.row_number().over(Window.partitionBy("case_id").orderBy("start")).alias("entry")))
    names = t.divisas.select(F.col("id").alias("currency_id"), F.col("nombre_es").alias("name"))
    # Month 0 lies before every start.
    items = t.componentes.where("proceso is not null").join(names, F.col("divisa") == names.currency_id, "left").select(
        "proceso", "name", F.coalesce(month_number(F.col("fecha")), F.lit(0)).alias("dated"), F.col("monto").cast(MONEY).alias("amount"))
    # Bulk cases, with a hundredth of all items or more, shrink to one row per currency and month before they meet their case.
    bulk = F.col("proceso").isin(t.componentes.where("proceso is not null").freqItems(["proceso"], 0.01).first()[0])
    amounts = items.where(~bulk).unionByName(items.where(bulk).groupBy("proceso", "name", "dated").agg(F.sum("amount").alias("amount")))
    # The case itself counts from its first item of the currency on, and once if it was entered repeatedly.
    counted = items.groupBy("proceso", "name").agg(F.min("dated").alias("dated")).withColumn("counted", F.lit(1))
    runs = (amounts.unionByName(counted, allowMissingColumns=True).join(cases.hint("shuffle_hash"), F.col("proceso") == F.col("case_id"))
                   .withColumn("first", F.greatest("opened", "dated")).where("closed is null or first < closed")
                   .groupBy("name", "first", "closed").agg(
                       F.count(F.when(F.col("entry") == 1, F.col("counted"))).alias("cases"),
                       F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).alias("amount"), F.count("amount").alias("amounts")))
    measures = ("cases", "amount", "amounts")
    added = F.struct(F.col("first").alias("month"), *measures)
    taken_back = F.struct(F.col("closed").alias("month"), *[(-F.col(c)).alias(c) for c in measures])
    changes = (runs.select("name", F.inline(F.array(added, taken_back))).where("month is not null")
                   .groupBy("name", "month").agg(*[F.sum(c).alias(c) for c in measures]))
    # From here on there is one row per currency name and month at most.
    by_month = Window.partitionBy("name").orderBy("month")
    last = F.lit(t.bitacora.agg(month_number(F.max("fecha"))).first()[0]).cast("int")
    held = changes.select("name", "month", F.lead("month").over(by_month).alias("until"),
                          *[F.sum(c).over(by_month).alias(c) for c in ("cases", "amount", "amounts")])
    held = (held.where((F.col("cases") > 0) & (F.col("month") <= last))
                .withColumn("month", F.explode(F.sequence("month", F.least(F.col("until") - 1, last)))))
    return held.select(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))).alias("fin_de_mes"),
                       F.col("name").alias("divisa"), F.col("cases").cast("long").alias("casos"),
                       F.when(F.col("amounts") > 0, F.col("amount")).cast(MONEY).alias("saldo"))


STATUS_TRANSITIONS_SQL = """
WITH log AS (SELECT DISTINCT proceso, estado, fecha FROM bitacora WHERE fecha IS NOT NULL),
moves AS (SELECT proceso, estado AS desde_id, fecha, lead(estado) OVER w AS hasta_id, lead(fecha) OVER w AS next_date
          FROM log WINDOW w AS (PARTITION BY proceso ORDER BY fecha, estado))
SELECT desde_id, a.nombre_es AS desde, hasta_id, b.nombre_es AS hasta, count(*) AS transiciones,
       count(DISTINCT proceso) AS casos, avg(date_diff('day', fecha, next_date)) AS dias_promedio
FROM moves LEFT JOIN estados a ON a.id = desde_id LEFT JOIN estados b ON b.id = hasta_id
WHERE hasta_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_UNPAID_PORTFOLIO_SQL = f"""
WITH paid AS (SELECT proceso, min(fecha) AS close FROM bitacora JOIN estados e ON e.id = estado
              WHERE e.nombre_es = '{PAID_STATUS}' GROUP BY proceso),
cases AS (SELECT id, coalesce(fecradicac, fechainic) AS start, close FROM procesos LEFT JOIN paid ON proceso = id
          WHERE coalesce(fecradicac, fechainic) IS NOT NULL AND (proceso IS NULL OR close IS NOT NULL)),
items AS (SELECT c.id, start, close, fecha, monto, d.nombre_es AS divisa FROM componentes k JOIN cases c ON c.id = k.proceso
          LEFT JOIN divisas d ON d.id = k.divisa),
months AS (SELECT last_day(m) AS day FROM (SELECT unnest(generate_series(
           (SELECT date_trunc('month', min(start)) FROM cases), (SELECT max(fecha) FROM bitacora), INTERVAL 1 MONTH))::DATE AS m))
SELECT day AS fin_de_mes, divisa, count(DISTINCT id) AS casos, sum(monto)::DECIMAL(38, 6) AS saldo
FROM months JOIN items ON start <= day AND (close IS NULL OR close > day) AND (fecha IS NULL OR fecha <= day)
GROUP BY day, divisa
"""


# --------------------------------------------- entry points over a folder

def run_status_transitions(spark, folder):
    return status_transitions(Tables(spark, folder))


def run_monthly_unpaid_portfolio(spark, folder):
    return monthly_unpaid_portfolio(Tables(spark, folder))
