"""Approximate profiles stay within their stated error bounds of exact answers."""
from verity.sources.tables import ParquetCatalog


def test_profile_suggestions_pass_on_their_own_table(spark, sf001):
    from verity.plans.runs import evaluate, full_spec
    from verity.plans.suggestions import profile_suggestions
    from verity.rules import Rule
    from verity.sources.tables import ParquetCatalog

    df = ParquetCatalog(spark, sf001).table("item_loads")
    suggested = profile_suggestions(df, "ITEM_LOADS")
    kinds = {row[2] for row in suggested}
    assert {"NULL_CHECK", "RANGE_CHECK", "REGEX_CHECK", "MIN_LENGTH_CHECK"} <= kinds
    rules = [
        Rule(i, None, kind, "DB", "RAW", "item_loads", column, min_value=lo, max_value=hi, threshold=thr, pattern=pattern)
        for i, (_t, column, kind, lo, hi, pattern, thr, _b, _e) in enumerate(suggested)
    ]
    outcomes = evaluate(spark, ParquetCatalog(spark, sf001), rules, full_spec(sample=False))
    failing = [(o.rule.rule_type, o.rule.column_names, o.ratio, o.rule.threshold) for o in outcomes if o.status != "PASS"]
    assert failing == []
