import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.nested import extract_fields, flatten_nested, leaf_rows, project_nested
from tidemark.plans import records as R
from tidemark.sources.files import SourceMissing, read_xml_elements
from tidemark.sources.sinks import write_xml
from tidemark.sources.tables import Tables


def test_flatten_party_records(spark, odd):
    t = Tables(spark, odd)
    flat = R.flatten_party_records(R.party_records(t))
    assert flat.columns == ["id", "nombre", "zona_id", "zona_pais_id", "zona_pais_nombre_es"]
    assert flat.count() == t.datosloc.count()
    # a party whose zone is unknown has NULL leaves
    unknown = t.datosloc.join(t.zonas.select(F.col("id").alias("zid")), F.col("zona") == F.col("zid"), "left_anti")
    ids = [r[0] for r in unknown.select("id").collect()]
    if ids:
        row = flat.filter(F.col("id") == ids[0]).first()
        assert row.zona_id is None and row.zona_pais_id is None


def test_flatten_lists_and_nulls(spark):
    df = spark.createDataFrame([(1, {"a": 1}, [1, 2]), (2, None, []), (3, {"a": 3}, None)],
                               "id int, s struct<a:int>, xs array<int>")
    out = flatten_nested(df)
    assert out.columns == ["id", "s_a", "xs_0", "xs_1"]
    got = {r.id: (r.s_a, r.xs_0, r.xs_1) for r in out.collect()}
    assert got == {1: (1, 1, 2), 2: (None, None, None), 3: (3, None, None)}


def test_project_fills_missing_parents(spark, odd):
    proj = R.project_party_records(R.party_records(Tables(spark, odd)))
    assert proj.filter(F.col("ubicacion").isNull() | F.col("ubicacion.pais").isNull()).count() == 0
    assert dict(proj.dtypes)["ubicacion"] == "struct<zona_id:bigint,pais:struct<id:bigint,nombre:string>>"


def test_project_shape(spark):
    df = spark.createDataFrame([(1, None)], "id int, z struct<k:int>")
    out = project_nested(df, {"id": "id", "u": {"k": "z.k", "x": None}})
    assert out.first().u.k is None and out.first().u is not None


def test_convert_round_trip(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    summary = {r.formato: r.filas for r in R.convert_records(R.party_records(t), scratch_dir).collect()}
    n = t.datosloc.count()
    assert summary == {"csv": n, "json": n, "xml": n}
    back = spark.read.json(os.path.join(scratch_dir, "json"))
    assert "ubicacion" in back.columns


def test_extract_fields_aliases(spark, scratch_dir):
    # Made-up catalog records with the id as attribute or child and varied tag spellings.
    xml = """<catalogo>
<item id="7"><NOMBRE>  Uno </NOMBRE><id>99</id></item>
<item><ID>8</ID><name>Dos</name></item>
<item><titulo>Tres</titulo></item>
</catalogo>"""
    path = os.path.join(scratch_dir, "c.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(xml)
    got = R.extract_catalog(spark, path, "item").collect()
    assert [(r.id, r.nombre) for r in got] == [("7", "Uno"), ("8", "Dos"), ("", "Tres")]


def test_fields_keep_document_order(spark, scratch_dir):
    # Made-up elements and the id and name that they hold.
    cases = [
        ("<libro id='1'><nombre/><datos><nombre>inner</nombre></datos></libro>", ("1", "")),
        ("<libro id=''><datos><ID>no</ID><id> 2 </id><NOMBRE>no</NOMBRE></datos></libro>", ("2", "")),
        ("<libro id='3'><Name>first</Name><nombre>second</nombre></libro>", ("3", "first")),
        ("<libro><x><name>later</name><nombre>by alias order</nombre></x><id>4</id></libro>", ("4", "by alias order")),
        ("<libro id=\"a>'b\"><nombre>\n\u00a0 x &amp; <![CDATA[<y>]]><!-- no --> <b>z</b> tail</nombre></libro>", ("a>'b", "x & <y>")),
        ("<libro id='6'/>", ("6", "")),
        ("<libro ><nombre >seven</nombre></libro >", ("", "seven")),
        ("<libros><libro id='8'><nombre>deep</nombre></libro></libros>", ("8", "deep")),
    ]
    path = os.path.join(scratch_dir, "b.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write("<?xml version='1.0'?><c>" + "\n".join(xml for xml, _ in cases) + "</c>")
    got = extract_fields(read_xml_elements(spark, path, "libro"), R.PARTY_ALIASES).collect()
    assert [tuple(r) for r in got] == [expected for _, expected in cases]
    with pytest.raises(SourceMissing):
        read_xml_elements(spark, path + "x", "libro")
    with pytest.raises(ValueError):
        extract_fields(read_xml_elements(spark, path, "libro"), {"id": ["a b"]})


def rebuild(rows):
    """Nested value from (path, value) rows; lists come back as dicts by position."""
    out = {}
    for path, value in rows:
        *parents, last = path.split(".")
        at = out
        for p in parents:
            at = at.setdefault(p, {})
        at[last] = value
    return out


def test_party_histories_can_be_rebuilt(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    leaves = {}
    for r in R.convert_party_histories(R.party_histories(t), scratch_dir).collect():
        leaves.setdefault(r.doc_id, []).append((r.ruta, r.valor))
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    log = {}
    for r in t.bitacora.collect():
        log.setdefault(r.proceso, []).append((r.fecha is None, r.fecha, r.estado))
    cases = {}
    for r in t.procesos.orderBy("id").collect():
        entries = {str(i): {"estado": text(e), "fecha": text(f)} for i, (_, f, e) in
                   enumerate(sorted(log.get(r.id, []), key=lambda x: (x[0], str(x[1]), x[2])))}
        case = {"id": text(r.id), "cerrado": text(r.cerrado)} | ({"bitacora": entries} if entries else {})
        owed = cases.setdefault(r.deudorpos, {})
        owed[str(len(owed))] = case
    parties = t.datosloc.collect()
    assert len(leaves) == len(parties)
    for r in parties:
        owed = {"casos": cases[r.id]} if r.id in cases else {}
        assert rebuild(leaves[r.id]) == {"id": text(r.id), "nombre": r.nombre} | owed
    assert spark.read.option("rowTag", "parte").xml(os.path.join(scratch_dir, "xml")).select(
        F.size("casos.item")).where("`size(casos.item)` > 0").count() == len(cases.keys() & leaves.keys())


def test_lists_at_any_depth(spark, scratch_dir):
    df = spark.createDataFrame([(1, {"x": [[1, 2], [], [None]], "s": [{"b": [3]}, None]}, []), (2, None, None)],
                               "id int, a struct<x: array<array<int>>, s: array<struct<b: array<int>>>>, e array<int>")
    got = {(r.doc_id, r.ruta): r.valor for r in leaf_rows(df, "id").collect()}
    assert got == {(1, "id"): "1", (1, "a.x.0.0"): "1", (1, "a.x.0.1"): "2", (1, "a.x.2.0"): None, (1, "a.s.0.b.0"): "3",
                   (1, "a.s.1"): None, (2, "id"): "2", (2, "a"): None, (2, "e"): None}
    write_xml(df.where("id = 1"), scratch_dir)
    xml = "".join("".join(r.value.split()) for r in spark.read.text(scratch_dir).collect())
    assert "<s><item><b><item>3</item></b></item>" in xml and "<x><item><item>1</item><item>2</item></item>" in xml


def test_snapshot_counts(spark, sf0001, scratch_dir):
    out = {r.tabla: r.filas for r in R.snapshot_tables(R.parquet_reader(spark, sf0001), scratch_dir).collect()}
    t = Tables(spark, sf0001)
    for name, n in out.items():
        assert n == t[name].count()
    copy = spark.read.parquet(os.path.join(scratch_dir, "componentes"))
    assert dict(copy.dtypes)["monto"] == "decimal(18,6)"
