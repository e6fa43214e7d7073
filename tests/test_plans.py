"""Plan shapes: Python stays out of the word and matrix plans, and a page is parsed once."""
from corpuskit.plans import matrix, store, words


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_jvm_only_with_partial_aggregate(spark, sf001):
    p = plan(words.word_count(spark, sf001))
    assert "EvalPython" not in p and "partial_count" in p
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in p


def test_matrix_plan_is_jvm_only(spark, sf001):
    p = plan(matrix.matrix_products(spark, sf001))
    assert "EvalPython" not in p and "BroadcastHashJoin" in p


def test_top_words_per_group_limits_before_the_shuffle(spark, sf001):
    p = plan(words.top_words_per_collection(spark, sf001))
    assert "WindowGroupLimit" in p


def test_choosing_the_latest_version_sorts_no_text(spark, sf001):
    p = plan(store.dedupe_stored_articles(spark, sf001))
    assert "BroadcastHashJoin" in p and "Sort" not in p and "hashpartitioning" not in p
