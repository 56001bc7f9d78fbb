"""Documents whose other columns are named like those that the operators use inside."""

import pytest

import corpus_pipeline
from logtide.llm import line_runs, quality, secrets

NAMES = ["_f", "_votes", "_posterior", "quality_", "_key", "_digest", "_cuts", "_cleaned", "n_lines_removed", "_s", "known_", "secrets_",
         "_place", "others", "key", "digest", "component", "fp", "a.b", "votes"]
TEXT = "The first line of the text has quite a few words in it\nand the second one, number {}, has as many of them again, all different"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, (TEXT.format(i) if i % 4 else None), *[f"{name} {i}" for name in NAMES]) for i in range(12)]
    return spark.createDataFrame([*rows, rows[1], (None, "", *[None] * len(NAMES))],
                                 "doc_id bigint, text string, " + ", ".join(f"`{n}` string" for n in NAMES)).cache()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:4], ids=lambda s: s[0])
def test_stages_return_all_columns_unchanged(spark, docs, stage):
    got = stage[1](spark, docs, "")
    assert got.columns == docs.columns and [f.dataType for f in got.schema] == [f.dataType for f in docs.schema]
    rows = got.collect()
    assert len(rows) > 0
    for r in rows:
        assert r["doc_id"] is None or list(r)[2:] == [f"{name} {r['doc_id']}" for name in NAMES]
    assert stage[1](spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("operator,added", [
    (quality.judge, ["quality_"]), (line_runs.drop_repeated_runs, ["n_lines_removed"]), (secrets.find_secrets, ["known_", "secrets_"])])
def test_operators_replace_only_what_they_add(docs, operator, added):
    got = operator(docs)
    assert got.columns == [c for c in docs.columns if c not in added] + added
    same = [f"`{c}`" for c in docs.columns if c not in added and c != "text"]
    assert sorted(map(str, got.select(*same).collect())) == sorted(map(str, docs.select(*same).collect()))
