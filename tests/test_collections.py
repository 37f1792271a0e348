import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemark.plans import collections as C
from tidemark.sources.sinks import write_grouped_xml, write_json, write_text_report
from tidemark.sources.tables import Tables

CHECKED = [
    "defaults_by_country", "defaults_by_country_currency", "closing_delay_by_country",
    "days_to_paid_per_case", "agency_closing_time", "top_agencies_paid", "top_agencies_unpaid",
    "top_component_by_country", "case_items_by_type_currency", "case_status_timeline",
    "case_statement", "dangling_references_report", "agency_monthly_closures", "case_balance_by_currency",
]


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(C, name)(Tables(spark, sf001))
    assert_same(df, sf001, getattr(C, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(C, name)(Tables(spark, odd))
    assert_same(df, odd, getattr(C, name.upper() + "_SQL"))


def test_approx_debtors_within_bound(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in C.defaults_by_country(t).collect()}
    approx = {r[0]: (r[1], r[2]) for r in C.approx_debtors_by_country(t).collect()}
    assert exact.keys() == approx.keys()
    for k, (n, m) in exact.items():
        assert abs(approx[k][0] - n) <= 0.06 * n
        assert approx[k][1] == m


def test_agency_report_lines(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    rep = C.agency_report(t)
    rows = rep.collect()
    sections = {r.section for r in rows}
    assert sections == {1, 2, 3}
    assert all(r.position >= 0 for r in rows)
    n1 = C.agency_closing_time(t).count()
    assert sum(1 for r in rows if r.section == 1 and r.position > 0) == max(n1, 1)
    line = [r.line for r in rows if r.section == 2 and r.position == 1][0]
    assert line.startswith("1) ") and line.endswith(" procesos")
    out = os.path.join(scratch_dir, "report")
    write_text_report(rep, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.count("\n\n") == 2


def test_days_formatting(spark):
    from tidemark.functions.formatting import rounded_number
    df = spark.createDataFrame([(42.0,), (158.4628712871287,), (2.005,), (-3.5,), (None,)], "x double")
    got = [r[0] for r in df.select(rounded_number(F.col("x"), 2)).collect()]
    assert got == ["42.", "158.46", "2.01", "-3.5", None]


def test_empty_section_placeholder(spark, sf0001):
    t = Tables(spark, sf0001)
    frames = {n: t[n] for n in ("procesos", "empresas", "bitacora", "estados")}
    frames["procesos"] = t.procesos.filter(F.lit(False))
    from tidemark.sources.tables import from_frames
    rows = C.agency_report(from_frames(spark, frames)).collect()
    assert [(r.section, r.position, r.line) for r in rows if r.position > 0] == [
        (1, 1, C.NO_DATA), (2, 1, C.NO_DATA), (3, 1, C.NO_DATA)]


def test_report_writers(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    js = os.path.join(scratch_dir, "json")
    write_json(C.case_statement(t), js)
    back = spark.read.json(js)
    assert back.count() == C.case_statement(t).count()
    assert dict(back.dtypes)["monto_total"] == "string"
    xml = os.path.join(scratch_dir, "xml")
    top = C.top_component_by_country(t)
    write_grouped_xml(top, xml, "pais_deudor", "pais", "tipo", ["tipo", "cnt"], root_tag="paises")
    back = spark.read.option("rowTag", "pais").xml(xml)
    assert back.count() == top.select("pais_deudor").distinct().count()


def test_export_reports(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    out = C.export_reports(t, scratch_dir)
    js = spark.read.json(out["defaults_by_country"])
    assert js.count() == C.defaults_by_country(t).count()
    assert dict(js.dtypes)["monto_total"] == "string"
    xml = spark.read.option("rowTag", "pais").xml(out["top_component_by_country"])
    assert xml.count() == C.top_component_by_country(t).select("pais_deudor").distinct().count()
    assert "_nombre" in xml.columns
    rows = C.agency_report(t).collect()
    blocks = []
    for sec in (1, 2, 3):
        blocks.append("\n".join(r.line for r in sorted((r for r in rows if r.section == sec),
                                                         key=lambda r: r.position)))
    path = out["agency_report"]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text == "\n\n".join(blocks) + "\n"
    cs = spark.read.json(out["case_statement"])
    assert cs.count() == C.case_statement(t).count()
