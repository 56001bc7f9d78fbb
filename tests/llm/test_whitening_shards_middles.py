"""Whitening, sharding and fill-in-the-middle, against plain Python versions on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import fill_in_middle, sharding, whitening

SCHEMA = "doc_id bigint, text string, shard string, bucket string, record string, form string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdéß€𝄞", k=rng.randint(1, 9)))
    made = [(i, "".join(word() + rng.choice([" ", "  ", "\n", "\t "]) for _ in range(rng.choice([0, 1, 2, 30, 5000])))) for i in range(120)]
    return [*made, (200, None), (201, ""), (202, " \n "), (203, "has <S> in it " * 9), (None, "no id here"), (None, None),
            (204, "<"), (205, "x" * 200_000), (7, "same id, other text"), (8, "twice the same"), (8, "twice the same"), (8, "twice the same")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", None, "c") for i, t in texts], SCHEMA).repartition(3).cache()


def rearranged(doc_id, text):
    """(n, form, prefix, middle, output, text) of one document, written plainly."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[8 * i:8 * i + 8], 16) for i in range(4))
    if text == "" or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output, text


def test_fill_in_middle(docs, texts):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = [(i, *r[:4], sha(r[4]), sha(r[5])) for i, t in texts for r in [rearranged(i, t)]]
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    pieces = fill_in_middle.rearrange(docs)
    got = [tuple(r) for r in fill_in_middle.digests(pieces).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    joined = {}
    for r in sorted(pieces.where("doc_id between 10 and 120").collect(), key=lambda r: r["position"]):
        joined[r["doc_id"]] = joined.get(r["doc_id"], b"") + bytes(r["data"])
    assert all(joined[i].decode() == rearranged(i, t)[4] for i, t in texts if i in joined) and len(joined) == 110
    assert fill_in_middle.digests(fill_in_middle.rearrange(docs.limit(0))).count() == 0


def test_shards_hold_every_record_once(docs, texts):
    rows = sharding.write_shards(docs, 5, bucket_bytes=20_000).collect()
    assert sorted((tuple(r["record"]) for r in rows), key=str) == sorted(((i, t, "a", "b", None, "c") for i, t in texts), key=str)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    of_id = {}
    for r in rows:
        assert of_id.setdefault(r["record"]["doc_id"], r["shard"]) == r["shard"]
    again = sharding.write_shards(docs.repartition(7), 5, bucket_bytes=20_000)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert sharding.write_shards(docs.limit(0), 5).count() == 0


def test_shards_are_in_random_order(spark):
    rows = sharding.write_shards(spark.range(4000).selectExpr("id as doc_id", "'text' as text"), 2, bucket_bytes=2_000).collect()
    for shard in (0, 1):
        ids = [r["record"]["doc_id"] for r in sorted((r for r in rows if r["shard"] == shard), key=lambda r: r["slot"])]
        assert 1850 < len(ids) < 2150
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
        ascents = sum(a < b for a, b in zip(ids, ids[1:]))
        assert 0.45 < ascents / len(ids) < 0.55


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000).select(sharding.shard_of(F.col("id"), 8).alias("a"), sharding.shard_of(F.col("id"), 9).alias("b")).collect()
    assert all(r["b"] in (r["a"], 8) for r in ids)
    assert 400 < sum(r["b"] == 8 for r in ids) < 720


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 6)) + rng.normal(size=(300, 6)) * 0.1
    x[:, 5] = 0.25  # does not vary
    rows = [(i, v.tolist(), "label") for i, v in enumerate(x)] + [(None, x[0].tolist(), "l"), (0, x[0].tolist(), "l")]
    odd = [(900, None, "l"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "l"), (902, [1.0, float("nan"), 1.0, 1.0, 1.0, 1.0], "l"),
           (903, [float("-inf"), 1.0, 1.0, 1.0, 1.0, 1.0], "l")]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, component string").repartition(4).cache(), rows


@pytest.mark.parametrize("offset", [0, 1_000_000, 1 << 40])
def test_whitening(vectors, offset):
    frame, rows = vectors
    used = frame.where(whitening.usable("embedding")).select("vec_id", "component", whitening.in_steps("embedding", 64, offset).alias("x"))
    x = [[int(np.floor(64 * c)) for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    model = whitening.fit(used, "x", 4)
    expected = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    assert model.n == n and np.allclose(model.eigenvalues, expected[0][::-1][:4], rtol=1e-12)
    assert model.trace == pytest.approx(expected[0].sum(), rel=1e-12)
    assert whitening.identity_error(used, "x", model) < 1e-10
    got = sorted(((r["key"], int(r["deviation"]), r["whitened"]) for r in whitening.whiten(used, "x", "vec_id", model).collect()), key=str)
    centred = np.array(x, float) - np.array(sums) / n
    for (key, deviation, whitened), i in zip(got, sorted(range(n), key=lambda i: str((rows[i][0], sum((n * c - s) ** 2 for c, s in zip(x[i], sums)))))):
        assert key == rows[i][0] and deviation == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        assert np.allclose(np.abs(whitened), np.abs(centred[i] @ expected[1][:, ::-1][:, :4] / np.sqrt(expected[0][::-1][:4])), atol=1e-9)


def test_whitening_leaves_out_directions_without_variance_and_empty_tables(spark, vectors):
    frame, _ = vectors
    used = frame.where(whitening.usable("embedding")).select("vec_id", whitening.in_steps("embedding", 64).alias("x"))
    assert len(whitening.fit(used, "x").eigenvalues) == 5
    none = used.limit(0)
    model = whitening.fit(none, "x")
    assert model.n == 0 and whitening.identity_error(none, "x", model) == 0 and whitening.whiten(none, "x", "vec_id", model).count() == 0
    uneven = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3])], "vec_id bigint, x array<bigint>")
    with pytest.raises(Exception, match="different lengths"):
        whitening.fit(uneven, "x")


def test_sums_stay_exact_for_huge_entries(spark):
    big = 1 << 40
    x = [[0, big], [big, 3], [7, -big], [1, 1]]
    model = whitening.fit(spark.createDataFrame([(v,) for v in x], "x array<bigint>"), "x")
    exact = np.cov(np.array(x, float).T, bias=True)
    assert model.trace == pytest.approx(np.trace(exact), rel=1e-12)
    assert np.allclose(model.components * model.eigenvalues @ model.components.T, exact, rtol=1e-9, atol=exact.max() * 1e-12)
