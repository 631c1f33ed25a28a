"""Physical plans: no cartesian products in the candidate search or the
cascade, and no Python evaluation outside the directory-card steps."""

from __future__ import annotations

from firmlink.operators import matching
from firmlink.plans import queries as Q

AS_OF = "2025-01-15 00:00:00"
FORBIDDEN_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_candidates_plan_has_equi_joins_only(spark, tiny):
    plan = _plan(Q.name_candidates_exact(spark, tiny))
    assert not any(op in plan for op in FORBIDDEN_JOINS)
    assert not any(op in plan for op in PYTHON_NODES)


def test_cascade_plan_is_jvm_only(spark, tiny):
    clients, registry = Q._std(spark, tiny)
    plan = _plan(matching.match_cascade(clients, registry, AS_OF).matches)
    assert not any(op in plan for op in FORBIDDEN_JOINS)
    assert not any(op in plan for op in PYTHON_NODES)


def test_exact_match_prunes_columns_and_pushes_filters(spark, tiny):
    df = spark.read.parquet(f"{tiny}/identifiant_personne.parquet")
    plan = _plan(Q.prepare.ice_identifiers(df).select("numero_personne_host"))
    assert "PushedFilters: [IsNotNull(code_type_identifiant), EqualTo(code_type_identifiant,09)]" in plan
    assert "ReadSchema: struct<numero_personne_host:string,code_type_identifiant:string>" in plan
