"""Debt-collection reports over the ten-table case schema.

Tables: ``procesos`` (cases), ``datosloc`` (parties), ``zonas`` (zones),
``paises`` (countries), ``empresas`` (collection agencies), ``componentes``
(debt items of a case), ``tiposcomp`` and ``divisas`` (item types and
currencies), ``bitacora`` (status log) and ``estados`` (statuses).

Plan shape used throughout, chosen for very large logs and item tables:

* the status log is reduced to one row per case (a semi join for "ever had
  status X", a grouped ``min`` for "first date of status X") before it meets
  the cases, so repeated log rows never multiply anything;
* debt items are pre-aggregated per case (or per case and type/currency)
  before joining cases, so the bulk account that holds a tenth of all items
  collapses in the map-side partial aggregate instead of skewing a join;
* the small lookup tables (zones, countries, agencies, types, currencies,
  statuses) are left to adaptive execution, which broadcasts them only after
  measuring them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.formatting import day_month_year, plain_number
from tidemark.operators.relational import (
    first_status_date, having_status, lacking_status, ordered_array_agg, ranked_top_k, snowflake_join,
)
from tidemark.sources.tables import Tables

# Status name that marks a case as paid in full (compared exactly).
PAID_STATUS = "Cerrado. OBLIGACION CANCELADA en su TOTALIDAD."
# Status classes that put a case in default (compared exactly).
DEFAULT_CLASSES = ("PROMESA ROTA", "PROCESO JUDICIAL")

MONEY = "decimal(38,6)"


def paid_predicate(status: str = PAID_STATUS) -> Column:
    return F.col("nombre_es") == F.lit(status)


def default_predicate(classes: Sequence[str] = DEFAULT_CLASSES) -> Column:
    return F.col("clase_es").isin(list(classes))


def party_countries(t: Tables) -> DataFrame:
    """Parties with their country: ``(party_id, party_name, country)``.

    Inner joins party -> zone -> country; a dangling or NULL zone or country
    drops the party.
    """
    d = t.datosloc.select(F.col("id").alias("party_id"), F.col("nombre").alias("party_name"),
                          F.col("zona").alias("zone_id"))
    z = t.zonas.select(F.col("id").alias("zone_key"), F.col("pais").alias("country_id"))
    p = t.paises.select(F.col("id").alias("country_key"), F.col("nombre_es").alias("country"))
    return (snowflake_join(d, [(z, "zone_id", "zone_key"), (p, "country_id", "country_key")])
            .select("party_id", "party_name", "country"))


def _log(t: Tables) -> DataFrame:
    return t.bitacora.select("proceso", "estado", "fecha")


def _case_start(t: Tables) -> DataFrame:
    return t.procesos.select(
        F.col("id").alias("case_id"), "deudorpos", "receptor",
        F.coalesce("fecradicac", "fechainic").alias("start_date"))


def paid_cases(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Per case that ever reached ``status``: its start and first paid date.

    Columns ``case_id, deudorpos, receptor, start_date, close_date``; either
    date may be NULL.
    """
    first = first_status_date(_log(t), t.estados, paid_predicate(status))
    return (_case_start(t).join(first, F.col("case_id") == first.proceso)
            .select("case_id", "deudorpos", "receptor", "start_date",
                    F.col("first_date").alias("close_date")))


def defaulted_cases(t: Tables, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Cases with at least one log row in a default class: ``(id, deudorpos)``."""
    cases = t.procesos.select("id", "deudorpos")
    return having_status(cases, _log(t), t.estados, default_predicate(classes))


def defaults_by_country(t: Tables, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Debtor countries by distinct defaulted debtors and their cases' total debt."""
    per_case = t.componentes.groupBy("proceso").agg(F.sum("monto").alias("monto"))
    cases = defaulted_cases(t, classes)
    parties = party_countries(t)
    joined = (cases.join(per_case, cases.id == per_case.proceso)
                   .join(parties, F.col("deudorpos") == parties.party_id))
    return (joined.groupBy(F.col("country").alias("pais_deudor"))
                  .agg(F.count_distinct("deudorpos").alias("num_deudores"),
                       F.sum("monto").cast(MONEY).alias("monto_total"))
                  .orderBy(F.desc("num_deudores"), F.desc_nulls_last("monto_total")))


def approx_debtors_by_country(t: Tables, classes: Sequence[str] = DEFAULT_CLASSES,
                              rsd: float = 0.01) -> DataFrame:
    """As :func:`defaults_by_country`, with a HyperLogLog++ distinct count.

    The sketch keeps memory per country constant however many debtors there
    are, and merges map-side; the amount stays an exact decimal sum.
    """
    per_case = t.componentes.groupBy("proceso").agg(F.sum("monto").alias("monto"))
    cases = defaulted_cases(t, classes)
    parties = party_countries(t)
    joined = (cases.join(per_case, cases.id == per_case.proceso)
                   .join(parties, F.col("deudorpos") == parties.party_id))
    return (joined.groupBy(F.col("country").alias("pais_deudor"))
                  .agg(F.approx_count_distinct("deudorpos", rsd).cast("bigint").alias("num_deudores_aprox"),
                       F.sum("monto").cast(MONEY).alias("monto_total"))
                  .orderBy(F.desc("num_deudores_aprox"), F.desc_nulls_last("monto_total")))


def defaults_by_country_currency(t: Tables, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Defaulted debt per debtor country and currency name (NULL currency its own group)."""
    per_case = t.componentes.groupBy("proceso", "divisa").agg(F.sum("monto").alias("monto"))
    cur = t.divisas.select(F.col("id").alias("cur_id"), F.col("nombre_es").alias("divisa_name"))
    per_case = (per_case.join(cur, per_case.divisa == cur.cur_id, "left")
                        .select("proceso", "divisa_name", "monto"))
    cases = defaulted_cases(t, classes)
    parties = party_countries(t)
    joined = (cases.join(per_case, cases.id == per_case.proceso)
                   .join(parties, F.col("deudorpos") == parties.party_id))
    return (joined.groupBy(F.col("country").alias("pais_deudor"), F.col("divisa_name").alias("divisa"))
                  .agg(F.count_distinct("deudorpos").alias("num_deudores"),
                       F.sum("monto").cast(MONEY).alias("monto_total"))
                  .orderBy("pais_deudor", F.asc_nulls_last("divisa")))


def closing_delay_by_country(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Mean days from case start to first paid-in-full date, per debtor country."""
    cases = paid_cases(t, status).filter(F.col("start_date").isNotNull() & F.col("close_date").isNotNull())
    parties = party_countries(t)
    return (cases.join(parties, cases.deudorpos == parties.party_id)
                 .groupBy(F.col("country").alias("pais_deudor"))
                 .agg(F.avg(F.datediff("close_date", "start_date").cast("double")).alias("dias_promedio"))
                 .orderBy(F.desc("dias_promedio")))


def days_to_paid_per_case(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Per paid-in-full case: start date, first paid date and the days between."""
    return (paid_cases(t, status)
            .select(F.col("case_id").alias("proceso"),
                    F.col("start_date").alias("fecha_inicio"),
                    F.col("close_date").alias("fecha_cierre"),
                    F.datediff("close_date", "start_date").cast("int").alias("dias")))


def agency_closing_time(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Per receiving agency: mean days to close paid-in-full cases and their count."""
    cases = paid_cases(t, status).filter(F.col("start_date").isNotNull() & F.col("close_date").isNotNull())
    per_agency = (cases.groupBy("receptor")
                       .agg(F.avg(F.datediff("close_date", "start_date").cast("double")).alias("dias_promedio"),
                            F.count(F.lit(1)).alias("procesos_cerrados")))
    ag = t.empresas.select(F.col("id").alias("receptor_id"), F.col("notas_conf").alias("agencia"))
    return (per_agency.join(ag, per_agency.receptor == ag.receptor_id)
                      .select("receptor_id", "agencia", "dias_promedio", "procesos_cerrados")
                      .orderBy(F.asc("dias_promedio"), F.desc("procesos_cerrados"), F.asc("receptor_id")))


def _agency_counts(cases: DataFrame, t: Tables, name: str) -> DataFrame:
    per_agency = cases.groupBy("receptor").agg(F.count(F.lit(1)).alias(name))
    ag = t.empresas.select(F.col("id").alias("receptor_id"), F.col("notas_conf").alias("agencia"))
    return per_agency.join(ag, per_agency.receptor == ag.receptor_id).select("receptor_id", "agencia", name)


def paid_cases_by_agency(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Distinct cases that ever reached paid in full, per receiving agency (all agencies)."""
    cases = having_status(t.procesos.select("id", "receptor"), _log(t), t.estados, paid_predicate(status))
    return _agency_counts(cases, t, "procesos_cerrados_ok")


def _top_agency_order(measure: str) -> list[Column]:
    return [F.desc(measure), F.asc_nulls_last("agencia"), F.asc("receptor_id")]


def top_agencies_paid(t: Tables, k: int = 10, status: str = PAID_STATUS) -> DataFrame:
    """Top ``k`` receiving agencies by cases that ever reached paid in full."""
    counts = paid_cases_by_agency(t, status)
    return (ranked_top_k(counts, _top_agency_order("procesos_cerrados_ok"), k)
            .select("rank", "receptor_id", "agencia", "procesos_cerrados_ok"))


def top_agencies_unpaid(t: Tables, k: int = 10, status: str = PAID_STATUS) -> DataFrame:
    """Top ``k`` agencies by cases flagged closed that never reached paid in full."""
    closed = t.procesos.filter(F.col("cerrado") == F.lit(True)).select("id", "receptor")
    cases = lacking_status(closed, _log(t), t.estados, paid_predicate(status))
    counts = _agency_counts(cases, t, "procesos_cerrados_no_ok")
    return (ranked_top_k(counts, _top_agency_order("procesos_cerrados_no_ok"), k)
            .select("rank", "receptor_id", "agencia", "procesos_cerrados_no_ok"))


def top_component_by_country(t: Tables) -> DataFrame:
    """Most frequent debt-item type(s) per debtor country, ties kept."""
    per_case = t.componentes.groupBy("proceso", "tipo").agg(F.count(F.lit(1)).alias("n"))
    cases = t.procesos.select("id", "deudorpos")
    parties = party_countries(t)
    types = t.tiposcomp.select(F.col("id").alias("type_id"), F.col("nombre_es").alias("tipo_name"))
    joined = (per_case.join(cases, per_case.proceso == cases.id)
                      .join(parties, F.col("deudorpos") == parties.party_id)
                      .join(types, F.col("tipo") == types.type_id))
    counts = joined.groupBy(F.col("country").alias("pais_deudor"), F.col("tipo_name").alias("tipo")) \
                   .agg(F.sum("n").alias("cnt"))
    w = Window.partitionBy("pais_deudor")
    return (counts.withColumn("__max", F.max("cnt").over(w))
                  .filter(F.col("cnt") == F.col("__max"))
                  .select("pais_deudor", "tipo", "cnt")
                  .orderBy("pais_deudor", "tipo"))


def case_items_by_type_currency(t: Tables) -> DataFrame:
    """Totals of debt items per case, type name and currency name."""
    types = t.tiposcomp.select(F.col("id").alias("type_id"), F.col("nombre_es").alias("tipo_name"))
    cur = t.divisas.select(F.col("id").alias("cur_id"), F.col("nombre_es").alias("divisa_name"))
    # Aggregate by ids first (partial aggregation shrinks the bulk case), then
    # name the ids and merge ids that share a name.
    by_ids = (t.componentes.groupBy("proceso", "tipo", "divisa")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("monto").alias("m"),
                   F.min("fecha").alias("f0"), F.max("fecha").alias("f1")))
    named = (by_ids.join(types, by_ids.tipo == types.type_id, "left")
                   .join(cur, F.col("divisa") == cur.cur_id, "left"))
    return (named.groupBy("proceso", F.col("tipo_name").alias("tipo"), F.col("divisa_name").alias("divisa"))
                 .agg(F.sum("n").alias("n_items"), F.sum("m").cast(MONEY).alias("monto_total"),
                      F.min("f0").alias("primera_fecha"), F.max("f1").alias("ultima_fecha")))


def month_part(date: Column) -> Column:
    """A number that rises with the month; undated rows come last.  A bulk case is sorted month by month."""
    return F.coalesce(F.year(date) * 12 + F.month(date), F.lit(2 ** 31 - 1))


def case_status_timeline(t: Tables) -> DataFrame:
    """Per case: ordered status-name history with first and last log dates."""
    st = t.estados.select(F.col("id").alias("state_id"), F.col("nombre_es").alias("state_name"))
    log = _log(t).join(st, F.col("estado") == st.state_id)
    date = F.col("fecha")
    measures = {"n_entradas": (F.sum, F.lit(1)), "primera_fecha": (F.min, date), "ultima_fecha": (F.max, date)}
    return (ordered_array_agg(log, ["proceso"], F.col("state_name"), [date.isNull(), date, F.col("estado")],
                              name="estados_hist", part=month_part(date), measures=measures)
            .select("proceso", *measures, "estados_hist"))


def component_line(type_name: Column, amount: Column, currency: Column, date: Column) -> Column:
    """``'<type>, [<amount>, <currency>], <DD-MM-YYYY>'`` with NULL parts printed empty."""
    def blank(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))
    return F.concat(blank(type_name), F.lit(", ["), blank(plain_number(amount, 6)), F.lit(", "),
                    blank(currency), F.lit("], "), blank(day_month_year(date)))


def case_statement(t: Tables) -> DataFrame:
    """Per case: both parties and countries, both agencies, total and dated item lines."""
    types = t.tiposcomp.select(F.col("id").alias("type_id"), F.col("nombre_es").alias("tipo_name"))
    cur = t.divisas.select(F.col("id").alias("cur_id"), F.col("nombre_es").alias("divisa_name"))
    items = (t.componentes.join(types, F.col("tipo") == types.type_id)
                          .join(cur, F.col("divisa") == cur.cur_id))
    line = component_line(F.col("tipo_name"), F.col("monto"), F.col("divisa_name"), F.col("fecha"))
    per_case = ordered_array_agg(items, ["proceso"], line, [F.col("fecha").isNull(), F.col("fecha"), F.col("tipo"), F.col("id")],
                                 name="componentes", part=month_part(F.col("fecha")), measures={"monto_total": (F.sum, F.col("monto"))})
    parties = party_countries(t)
    cred = parties.select(F.col("party_id").alias("cred_id"), F.col("party_name").alias("nombre_acreedor"),
                          F.col("country").alias("pais_acreedor"))
    debt = parties.select(F.col("party_id").alias("debt_id"), F.col("party_name").alias("nombre_deudor"),
                          F.col("country").alias("pais_deudor"))
    send = t.empresas.select(F.col("id").alias("send_id"), F.col("notas_conf").alias("agencia_remitente"))
    recv = t.empresas.select(F.col("id").alias("recv_id"), F.col("notas_conf").alias("agencia_receptora"))
    cases = t.procesos.select("id", "acreedor", "deudorpos", "remitente", "receptor")
    out = (cases.join(per_case, cases.id == per_case.proceso)
                .join(cred, F.col("acreedor") == cred.cred_id)
                .join(debt, F.col("deudorpos") == debt.debt_id)
                .join(send, F.col("remitente") == send.send_id)
                .join(recv, F.col("receptor") == recv.recv_id))
    return out.select(F.col("id").alias("id_proceso"), "nombre_acreedor", "pais_acreedor",
                      "nombre_deudor", "pais_deudor", "agencia_remitente", "agencia_receptora",
                      F.col("monto_total").cast(MONEY).alias("monto_total"), "componentes")


# References of the collection schema: (table, column, target table, target key).
REFERENCES = (
    ("procesos", "acreedor", "datosloc", "id"),
    ("procesos", "deudorpos", "datosloc", "id"),
    ("procesos", "remitente", "empresas", "id"),
    ("procesos", "receptor", "empresas", "id"),
    ("datosloc", "zona", "zonas", "id"),
    ("zonas", "pais", "paises", "id"),
    ("componentes", "proceso", "procesos", "id"),
    ("bitacora", "proceso", "procesos", "id"),
    ("componentes", "tipo", "tiposcomp", "id"),
    ("componentes", "divisa", "divisas", "id"),
    ("bitacora", "estado", "estados", "id"),
)


def dangling_references_report(t: Tables) -> DataFrame:
    """Rows, NULL references and orphan references for every foreign key.

    Each referencing column is first reduced to ``(value, count)`` so hot
    values (the bulk case, a busy agency) cost one row in the join with the
    target keys.
    """
    parts = []
    for table, column, target, key in REFERENCES:
        counts = t[table].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = t[target].select(F.col(key).alias("k")).distinct()
        marked = counts.join(keys, counts.v == keys.k, "left")
        parts.append(marked.agg(
            F.lit(f"{table}.{column}").alias("referencia"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("filas"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulas"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("k").isNull(), F.col("n"))),
                       F.lit(0)).cast("bigint").alias("huerfanas")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Expected-result SQL (DuckDB) used by the tests to check the reports above. ---

_PAID_SQL = PAID_STATUS.replace("'", "''")
_DEFAULT_SQL = ", ".join("'" + c + "'" for c in DEFAULT_CLASSES)

_PARTIES_CTE = """parties AS (
  SELECT d.id AS party_id, d.nombre AS party_name, p.nombre_es AS country
  FROM datosloc d JOIN zonas z ON z.id = d.zona JOIN paises p ON p.id = z.pais)"""

_PAID_CTE = f"""paid AS (
  SELECT b.proceso, MIN(b.fecha) AS cierre
  FROM bitacora b JOIN estados e ON e.id = b.estado
  WHERE e.nombre_es = '{_PAID_SQL}'
  GROUP BY b.proceso)"""

_IS_DEFAULTED = f"""EXISTS (SELECT 1 FROM bitacora b JOIN estados e ON e.id = b.estado
              WHERE b.proceso = c.id AND e.clase_es IN ({_DEFAULT_SQL}))"""

_IS_PAID = f"""EXISTS (SELECT 1 FROM bitacora b JOIN estados e ON e.id = b.estado
              WHERE b.proceso = c.id AND e.nombre_es = '{_PAID_SQL}')"""

DEFAULTS_BY_COUNTRY_SQL = f"""
WITH {_PARTIES_CTE}
SELECT pt.country AS pais_deudor, COUNT(DISTINCT c.deudorpos) AS num_deudores,
       CAST(SUM(k.monto) AS DECIMAL(38,6)) AS monto_total
FROM procesos c JOIN parties pt ON pt.party_id = c.deudorpos
JOIN componentes k ON k.proceso = c.id
WHERE {_IS_DEFAULTED}
GROUP BY pt.country
"""

DEFAULTS_BY_COUNTRY_CURRENCY_SQL = f"""
WITH {_PARTIES_CTE}
SELECT pt.country AS pais_deudor, dv.nombre_es AS divisa, COUNT(DISTINCT c.deudorpos) AS num_deudores,
       CAST(SUM(k.monto) AS DECIMAL(38,6)) AS monto_total
FROM procesos c JOIN parties pt ON pt.party_id = c.deudorpos
JOIN componentes k ON k.proceso = c.id
LEFT JOIN divisas dv ON dv.id = k.divisa
WHERE {_IS_DEFAULTED}
GROUP BY pt.country, dv.nombre_es
"""

CLOSING_DELAY_BY_COUNTRY_SQL = f"""
WITH {_PARTIES_CTE}, {_PAID_CTE}
SELECT pt.country AS pais_deudor,
       CAST(AVG(paid.cierre - COALESCE(c.fecradicac, c.fechainic)) AS DOUBLE) AS dias_promedio
FROM procesos c JOIN paid ON paid.proceso = c.id
JOIN parties pt ON pt.party_id = c.deudorpos
WHERE COALESCE(c.fecradicac, c.fechainic) IS NOT NULL AND paid.cierre IS NOT NULL
GROUP BY pt.country
"""

DAYS_TO_PAID_PER_CASE_SQL = f"""
WITH {_PAID_CTE}
SELECT c.id AS proceso, COALESCE(c.fecradicac, c.fechainic) AS fecha_inicio,
       paid.cierre AS fecha_cierre,
       CAST(paid.cierre - COALESCE(c.fecradicac, c.fechainic) AS INTEGER) AS dias
FROM procesos c JOIN paid ON paid.proceso = c.id
"""

AGENCY_CLOSING_TIME_SQL = f"""
WITH {_PAID_CTE},
spans AS (
  SELECT c.receptor, paid.cierre - COALESCE(c.fecradicac, c.fechainic) AS dias
  FROM procesos c JOIN paid ON paid.proceso = c.id
  WHERE COALESCE(c.fecradicac, c.fechainic) IS NOT NULL AND paid.cierre IS NOT NULL)
SELECT e.id AS receptor_id, e.notas_conf AS agencia, CAST(AVG(s.dias) AS DOUBLE) AS dias_promedio,
       COUNT(*) AS procesos_cerrados
FROM spans s JOIN empresas e ON e.id = s.receptor
GROUP BY e.id, e.notas_conf
"""

TOP_AGENCIES_PAID_SQL = f"""
WITH counts AS (
  SELECT e.id AS receptor_id, e.notas_conf AS agencia, COUNT(*) AS procesos_cerrados_ok
  FROM procesos c JOIN empresas e ON e.id = c.receptor
  WHERE {_IS_PAID}
  GROUP BY e.id, e.notas_conf)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY procesos_cerrados_ok DESC, agencia ASC NULLS LAST, receptor_id)
            AS INTEGER) AS rank, receptor_id, agencia, procesos_cerrados_ok
FROM counts ORDER BY rank LIMIT 10
"""

TOP_AGENCIES_UNPAID_SQL = f"""
WITH counts AS (
  SELECT e.id AS receptor_id, e.notas_conf AS agencia, COUNT(*) AS procesos_cerrados_no_ok
  FROM procesos c JOIN empresas e ON e.id = c.receptor
  WHERE c.cerrado AND NOT {_IS_PAID}
  GROUP BY e.id, e.notas_conf)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY procesos_cerrados_no_ok DESC, agencia ASC NULLS LAST, receptor_id)
            AS INTEGER) AS rank, receptor_id, agencia, procesos_cerrados_no_ok
FROM counts ORDER BY rank LIMIT 10
"""

TOP_COMPONENT_BY_COUNTRY_SQL = f"""
WITH {_PARTIES_CTE},
cnt AS (
  SELECT pt.country AS pais_deudor, t.nombre_es AS tipo, COUNT(*) AS cnt
  FROM componentes k JOIN procesos c ON c.id = k.proceso
  JOIN parties pt ON pt.party_id = c.deudorpos
  JOIN tiposcomp t ON t.id = k.tipo
  GROUP BY pt.country, t.nombre_es)
SELECT pais_deudor, tipo, cnt FROM cnt
WHERE cnt = (SELECT MAX(c2.cnt) FROM cnt c2 WHERE c2.pais_deudor = cnt.pais_deudor)
"""

CASE_ITEMS_BY_TYPE_CURRENCY_SQL = """
SELECT k.proceso, t.nombre_es AS tipo, d.nombre_es AS divisa, COUNT(*) AS n_items,
       CAST(SUM(k.monto) AS DECIMAL(38,6)) AS monto_total,
       MIN(k.fecha) AS primera_fecha, MAX(k.fecha) AS ultima_fecha
FROM componentes k LEFT JOIN tiposcomp t ON t.id = k.tipo LEFT JOIN divisas d ON d.id = k.divisa
GROUP BY k.proceso, t.nombre_es, d.nombre_es
"""

CASE_STATUS_TIMELINE_SQL = """
SELECT b.proceso, COUNT(*) AS n_entradas, MIN(b.fecha) AS primera_fecha, MAX(b.fecha) AS ultima_fecha,
       list(e.nombre_es ORDER BY b.fecha ASC NULLS LAST, b.estado ASC) AS estados_hist
FROM bitacora b JOIN estados e ON e.id = b.estado
GROUP BY b.proceso
"""

CASE_STATEMENT_SQL = f"""
WITH {_PARTIES_CTE},
items AS (
  SELECT k.proceso, CAST(SUM(k.monto) AS DECIMAL(38,6)) AS monto_total,
         list(t.nombre_es || ', [' || COALESCE(regexp_replace(CAST(k.monto AS VARCHAR), '0+$', ''), '')
              || ', ' || COALESCE(dv.nombre_es, '') || '], ' || COALESCE(strftime(k.fecha, '%d-%m-%Y'), '')
              ORDER BY k.fecha ASC NULLS LAST, k.tipo ASC, k.id ASC) AS componentes
  FROM componentes k JOIN tiposcomp t ON t.id = k.tipo JOIN divisas dv ON dv.id = k.divisa
  GROUP BY k.proceso)
SELECT c.id AS id_proceso, a.party_name AS nombre_acreedor, a.country AS pais_acreedor,
       b.party_name AS nombre_deudor, b.country AS pais_deudor,
       r.notas_conf AS agencia_remitente, s.notas_conf AS agencia_receptora,
       i.monto_total, i.componentes
FROM procesos c JOIN parties a ON a.party_id = c.acreedor JOIN parties b ON b.party_id = c.deudorpos
JOIN empresas r ON r.id = c.remitente JOIN empresas s ON s.id = c.receptor
JOIN items i ON i.proceso = c.id
"""

DANGLING_REFERENCES_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}.{col}' AS referencia, COUNT(*) AS filas,
       COUNT(*) FILTER (WHERE r.{col} IS NULL) AS nulas,
       COUNT(*) FILTER (WHERE r.{col} IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM {tg} x WHERE x.{key} = r.{col})) AS huerfanas
FROM {tb} r""" for tb, col, tg, key in REFERENCES)


def agency_monthly_closures(t: Tables, status: str = PAID_STATUS) -> DataFrame:
    """Paid-in-full cases per receiving agency and calendar month of the first paid date.

    Follows agency efficiency over time: a case counts once, in the month
    its first dated paid-in-full entry falls; cases whose paid entries are
    all undated are left out.
    """
    cases = paid_cases(t, status).filter(F.col("close_date").isNotNull())
    per = (cases.groupBy("receptor", F.trunc("close_date", "month").alias("mes"))
                .agg(F.count(F.lit(1)).alias("procesos_cerrados_ok"),
                     F.avg(F.datediff("close_date", "start_date").cast("double")).alias("dias_promedio")))
    ag = t.empresas.select(F.col("id").alias("receptor_id"), F.col("notas_conf").alias("agencia"))
    return (per.join(ag, per.receptor == ag.receptor_id)
               .select("receptor_id", "agencia", "mes", "procesos_cerrados_ok", "dias_promedio")
               .orderBy("receptor_id", "mes"))


def case_balance_by_currency(t: Tables) -> DataFrame:
    """Open balance per case and currency: debt, credits, balance and latest item date.

    Positive amounts are debt and negative ones credits; currencies are never
    added together.  A NULL or unknown currency id, or a currency without a
    name, forms its own group; NULL amounts are ignored.
    """
    cur = t.divisas.select(F.col("id").alias("cur_id"), F.col("nombre_es").alias("divisa_name"))
    by_ids = (t.componentes.groupBy("proceso", "divisa")
              .agg(F.sum(F.when(F.col("monto") > 0, F.col("monto"))).alias("d"),
                   F.sum(F.when(F.col("monto") < 0, F.col("monto"))).alias("c"),
                   F.sum("monto").alias("b"), F.max("fecha").alias("f"), F.count(F.lit(1)).alias("n")))
    named = by_ids.join(cur, by_ids.divisa == cur.cur_id, "left")
    return (named.groupBy("proceso", F.col("divisa_name").alias("divisa"))
                 .agg(F.sum("n").alias("n_items"),
                      F.coalesce(F.sum("d"), F.lit(0)).cast(MONEY).alias("deuda"),
                      F.coalesce(F.sum("c"), F.lit(0)).cast(MONEY).alias("abonos"),
                      F.sum("b").cast(MONEY).alias("saldo"),
                      F.max("f").alias("ultima_fecha")))


# --- Agency report: three sections of numbered text lines. ---

NO_NAME = "(sin nombre)"
NO_DATA = "(sin datos)"
# Section headings of the agency report.
AGENCY_REPORT_HEADINGS = {
    1: "Tiempo promedio de cierre por agencia (procesos pagados en su totalidad)",
    2: "Top 10 agencias por procesos cerrados con pago total",
    3: "Top 10 agencias por procesos cerrados sin pago total",
}


def _display_name(c: Column) -> Column:
    return F.coalesce(c, F.lit(NO_NAME))


def agency_report(t: Tables, k: int = 10, status: str = PAID_STATUS) -> DataFrame:
    """Agency closing times and both top-k lists as ``(section, position, line)`` rows.

    Position 0 is each section's heading; entries are numbered from 1; an
    empty section gets one ``(sin datos)`` line.  Mean days print rounded
    half away from zero to two decimals without trailing zeros (``42.``).
    """
    from tidemark.functions.formatting import rounded_number

    spark = t.procesos.sparkSession
    closing = agency_closing_time(t, status)
    order = Window.orderBy(F.asc("dias_promedio"), F.desc("procesos_cerrados"), F.asc("receptor_id"))
    s1 = closing.select(
        F.lit(1).alias("section"), F.row_number().over(order).cast("int").alias("position"),
        F.concat(_display_name(F.col("agencia")), F.lit(": "), rounded_number(F.col("dias_promedio"), 2),
                 F.lit(" días (procesos "), F.col("procesos_cerrados").cast("string"), F.lit(")")).alias("line"))

    def ranked(df: DataFrame, measure: str, section: int) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col("rank").alias("position"),
            F.concat(F.col("rank").cast("string"), F.lit(") "), _display_name(F.col("agencia")), F.lit(": "),
                     F.col(measure).cast("string"), F.lit(" procesos")).alias("line"))

    s2 = ranked(top_agencies_paid(t, k, status), "procesos_cerrados_ok", 2)
    s3 = ranked(top_agencies_unpaid(t, k, status), "procesos_cerrados_no_ok", 3)
    entries = s1.unionByName(s2).unionByName(s3)
    fixed = spark.createDataFrame(
        [(s, 0, h) for s, h in AGENCY_REPORT_HEADINGS.items()],
        "section int, position int, line string")
    placeholders = spark.createDataFrame(
        [(s, 1, NO_DATA) for s in AGENCY_REPORT_HEADINGS], "section int, position int, line string")
    placeholders = placeholders.join(entries.select("section").distinct(), "section", "left_anti")
    return (fixed.unionByName(entries.select(F.col("section").cast("int"), "position", "line"))
                 .unionByName(placeholders)
                 .orderBy("section", "position"))


# --- Entry points over a folder of tables: (spark, folder) -> DataFrame. ---

def run_defaults_by_country(spark, folder):
    return defaults_by_country(Tables(spark, folder))


def run_approx_debtors_by_country(spark, folder):
    return approx_debtors_by_country(Tables(spark, folder))


def run_defaults_by_country_currency(spark, folder):
    return defaults_by_country_currency(Tables(spark, folder))


def run_closing_delay_by_country(spark, folder):
    return closing_delay_by_country(Tables(spark, folder))


def run_days_to_paid_per_case(spark, folder):
    return days_to_paid_per_case(Tables(spark, folder))


def run_agency_closing_time(spark, folder):
    return agency_closing_time(Tables(spark, folder))


def run_top_agencies_paid(spark, folder):
    return top_agencies_paid(Tables(spark, folder))


def run_top_agencies_unpaid(spark, folder):
    return top_agencies_unpaid(Tables(spark, folder))


def run_top_component_by_country(spark, folder):
    return top_component_by_country(Tables(spark, folder))


def run_case_items_by_type_currency(spark, folder):
    return case_items_by_type_currency(Tables(spark, folder))


def run_case_status_timeline(spark, folder):
    return case_status_timeline(Tables(spark, folder))


def run_case_statement(spark, folder):
    return case_statement(Tables(spark, folder))


def run_dangling_references_report(spark, folder):
    return dangling_references_report(Tables(spark, folder))


def run_agency_monthly_closures(spark, folder):
    return agency_monthly_closures(Tables(spark, folder))


def run_case_balance_by_currency(spark, folder):
    return case_balance_by_currency(Tables(spark, folder))


def run_agency_report(spark, folder):
    return agency_report(Tables(spark, folder))

AGENCY_MONTHLY_CLOSURES_SQL = f"""
WITH {_PAID_CTE}
SELECT e.id AS receptor_id, e.notas_conf AS agencia, CAST(date_trunc('month', paid.cierre) AS DATE) AS mes,
       COUNT(*) AS procesos_cerrados_ok,
       CAST(AVG(paid.cierre - COALESCE(c.fecradicac, c.fechainic)) AS DOUBLE) AS dias_promedio
FROM procesos c JOIN paid ON paid.proceso = c.id JOIN empresas e ON e.id = c.receptor
WHERE paid.cierre IS NOT NULL
GROUP BY e.id, e.notas_conf, date_trunc('month', paid.cierre)
"""

CASE_BALANCE_BY_CURRENCY_SQL = """
SELECT k.proceso, d.nombre_es AS divisa, COUNT(*) AS n_items,
       CAST(COALESCE(SUM(k.monto) FILTER (WHERE k.monto > 0), 0) AS DECIMAL(38,6)) AS deuda,
       CAST(COALESCE(SUM(k.monto) FILTER (WHERE k.monto < 0), 0) AS DECIMAL(38,6)) AS abonos,
       CAST(SUM(k.monto) AS DECIMAL(38,6)) AS saldo, MAX(k.fecha) AS ultima_fecha
FROM componentes k LEFT JOIN divisas d ON d.id = k.divisa
GROUP BY k.proceso, d.nombre_es
"""


def export_reports(t: Tables, dest: str) -> dict[str, str]:
    """Write the collection reports under ``dest`` in their delivery formats.

    JSON Lines for the country reports and case statements (amounts as
    text, NULL fields kept), one XML document for the top item types per
    country, and the agency report as one UTF-8 text document.  Returns the
    path of each output.
    """
    from tidemark.sources.sinks import write_grouped_xml, write_json, write_text_report
    out = {name: os.path.join(dest, name) for name in
           ("defaults_by_country", "closing_delay_by_country", "case_statement",
            "top_component_by_country", "agency_report")}
    write_json(defaults_by_country(t), out["defaults_by_country"])
    write_json(closing_delay_by_country(t), out["closing_delay_by_country"])
    write_json(case_statement(t), out["case_statement"])
    write_grouped_xml(top_component_by_country(t), out["top_component_by_country"], "pais_deudor", "pais",
                      "tipo", ["tipo", "cnt"], root_tag="paises", parent_attr="nombre")
    write_text_report(agency_report(t), out["agency_report"])
    return out
