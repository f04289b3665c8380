"""Models trained on small corpora, and mixing."""

import math

from pyspark.sql import functions as F

from sluice.llm.importance import resampled
from sluice.llm.language_model import scored
from sluice.llm.languages import languages
from sluice.llm.mixing import mixed_documents, mixing_plan


def test_languages_of_held_out_texts(docs, empty):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))
    found = {r.doc_id: r.lang_pred for r in languages(docs, ~held_out).collect()}
    assert all(found[i] == ("en" if i % 3 else "fr") for i in range(0, 30, 5))
    assert [found[i] for i in (32, 33, 34, 35)] == ["und"] * 4
    assert languages(empty, F.lit(True)).count() == 0


def test_scores_of_seen_and_unseen_words(spark):
    rows = [(k, t) for k, t in enumerate(["a b a c", "a b b", "c a b", None, "b c d e"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = docs.unionByName(spark.createDataFrame([(100 + k, w) for k, w in enumerate(["a", "b", "c", "d", "e", "unseen"])], docs.schema))
    found = {r.doc_id: r for r in scored(asked, F.col("doc_id") < 100).collect()}
    end_alone = 10 ** found[3].score
    assert found[3].n_tokens == 1 and 0 < end_alone < 1
    assert all(found[105].score < found[k].score < 0 for k in range(100, 105))
    assert found[0].train_tokens == 19 and found[105].n_known == 1
    assert math.isclose(found[105].base_score, math.log10(1 / 26) + math.log10(6 / 26), rel_tol=1e-9)


def test_junk_is_not_resampled(spark, docs, empty):
    junk = spark.createDataFrame([(k, "*** ### " * 40) for k in range(100, 110)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(junk)
    labels = spark.createDataFrame([(k, int(k < 30)) for k in (*range(0, 30, 2), 100, 101)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in resampled(rows, labels).collect()}
    assert all(kept[k] for k in range(30)) and not any(kept[k] for k in (*range(100, 110), 32, 33, 34))
    assert resampled(empty, labels).count() == 0


def test_mix_is_full_and_repeatable(docs, empty):
    plan = mixing_plan(docs)
    rows = sorted(plan.collect(), key=str)
    assert rows == sorted(mixing_plan(docs.repartition(5)).collect(), key=str)
    targets = {(r.source_size, r.target) for r in rows}
    assert math.isclose(sum(t for _, t in targets), sum(r.size for r in rows))
    assert all(t <= 3 * n for n, t in targets) and all(r.taken <= 3 * r.size for r in rows)
    assert mixed_documents(docs).columns == docs.columns
    assert mixing_plan(empty).count() == 0 and mixed_documents(empty).count() == 0
