"""Test extraction of warehouse column lineage from synthetic SQL statements."""

import random

import pytest

from logloom.audit.column_lineage import build_column_lineage
from logloom.audit.jobs import sql_column_lineage
from logloom.health.jobs import sql_table_usage
from logloom.messages import Kind
from tests.builders import make_entry, log_of, collect_sorted

CASES = {
    "aliases": (
        "SELECT d.code AS label, s.* FROM mart.stay d LEFT JOIN [mart].[Subject] AS s"
        " ON s.id = d.who WHERE d.noted_on BETWEEN @p1 AND @p2",
        {
            "mart.stay.code read",
            "mart.subject.* read",
            "mart.subject.id joined",
            "mart.stay.who joined",
            "mart.stay.noted_on filtered",
        },
    ),
    "set operations and literals": (
        "WITH picked AS (SELECT who FROM mart.a\nINTERSECT ((SELECT who FROM mart.b"
        " WHERE note <> 'it''s (SELECT x FROM no.table' AND n > 1.5))) SELECT COUNT(*) FROM picked",
        {
            "mart.a.who read",
            "mart.b.who read",
            "mart.b.note filtered",
            "mart.b.n filtered",
        },
    ),
    "sub-query in a condition": (
        "SELECT ward, SUM(dose * 2) FROM mart.a WHERE (who IN (SELECT id FROM mart.b WHERE ok = 1)"
        " OR age IS NULL) GROUP BY ward ORDER BY ward DESC",
        {
            "mart.a.ward read",
            "mart.a.dose read",
            "mart.a.who filtered",
            "mart.a.age filtered",
            "mart.a.ward grouped",
            "mart.a.ward sorted",
            "mart.b.id read",
            "mart.b.ok filtered",
        },
    ),
    "bare column of two tables": (
        "SELECT code, b.n FROM mart.a, mart.b",
        {"mart.a.code read?", "mart.b.code read?", "mart.b.n read"},
    ),
    "correlated sub-query": (
        "SELECT TOP 5 name FROM dbo.person p WHERE EXISTS (SELECT * FROM dbo.lab l WITH (NOLOCK)"
        " WHERE l.mrn = p.mrn)",
        {"dbo.person.name read", "dbo.lab.mrn filtered", "dbo.person.mrn filtered"},
    ),
    "comments, units and labels": (
        "/* for the study */ SELECT N'--' note, CAST([home ward] AS INT) w -- don't JOIN a.b ON c\n"
        'FROM dbo.stay WHERE DATEADD(DAY, 3, "from") > @p1 ORDER BY w;',
        {
            "dbo.stay.home ward read",
            "dbo.stay.from filtered",
            "dbo.stay.home ward sorted",
        },
    ),
    "nested comments": (
        "SELECT a /* was: /* it's old */ , ssn FROM m.old /*/**/*/ */ FROM m.t -- /* no\n"
        "WHERE b = '/* /*' AND [c /* d] = 1 /* cut /* off */ AND hiv = 1",
        {"m.t.a read", "m.t.b filtered", "m.t.c /* d filtered"},
    ),
    "star in a WITH name": (
        "WITH w AS (SELECT * FROM dbo.person) SELECT w.ssn FROM w WHERE w.hiv = 1",
        {"dbo.person.ssn read", "dbo.person.hiv filtered"},
    ),
    "renamed through a union and a derived table": (
        "WITH u (k, t) AS (SELECT id, born FROM m.a UNION ALL SELECT id, MAX(seen) FROM d.m.b)"
        " SELECT COUNT(*) FROM (SELECT t AS day FROM u) AS x JOIN m.c ON c.at = x.day",
        {"m.a.id read", "m.a.born read", "d.m.b.id read", "d.m.b.seen read"}
        | {"m.a.born joined", "d.m.b.seen joined", "m.c.at joined"},
    ),
    **{
        f"nested {depth} deep": (
            f"SELECT 1 FROM dbo.person p WHERE {'(' * depth}p.ssn = 1{')' * depth} AND"
            f" {'EXISTS (SELECT 1 WHERE ' * depth}p.hiv = 1{')' * depth}",
            {"dbo.person.ssn filtered", "dbo.person.hiv filtered"},
        )
        for depth in (3, 50, 3000)
    },
    "cut off": (
        "SELECT a FROM m.t WHERE b IN (SELECT 'open",
        {"m.t.a read", "m.t.b filtered"},
    ),
    "no SQL": (None, set()),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_column_lineage(spark, case):
    statement, expected = CASES[case]
    lineage_df = build_column_lineage(
        log_of(spark, make_entry(Kind.COUNT_SQL, 0, {"Sql": statement}))
    )
    columns = collect_sorted(
        lineage_df, "table_name", "column_name", "usage", "certain"
    )
    assert {
        f"{t}.{c} {usage}{'' if certain else '?'}" for t, c, usage, certain in columns
    } == expected


def test_lineage_covers_every_logged_table(spark, sample_data):
    tables = set(collect_sorted(sql_column_lineage(spark, sample_data), "table_name"))
    assert tables == set(
        collect_sorted(sql_table_usage(spark, sample_data), "table_name")
    )
