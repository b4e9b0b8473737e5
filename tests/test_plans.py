"""Physical plan shapes that the jobs rely on to scale."""

from __future__ import annotations

from quarry.plans import quotes, recommend, tax, tracks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_an_aggregate_not_a_window(spark, sf_dir):
    plan = plan_of(tax.period_dedup(spark, sf_dir))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_top_clients_limit_before_shuffle(spark, sf_dir):
    plan = plan_of(tax.top_clients_by_amount(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quote_decoding_stays_in_the_jvm(spark, sf_dir):
    plan = plan_of(quotes.history(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan
    assert "from_json" in plan


def test_recommendations_have_no_cartesian_product(spark, sf_dir):
    index = tracks.learned_index(spark, sf_dir)
    plan = plan_of(recommend.recommendations_for(spark, sf_dir, index))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan


def test_scores_are_native_arithmetic(spark, sf_dir):
    scores, _ = tracks.scored_tracks(spark, sf_dir)
    plan = plan_of(scores)
    assert "EvalPython" not in plan and "UDF" not in plan
