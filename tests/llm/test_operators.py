"""The corpus preparation operators against brute force on small made-up rows."""

import hashlib
import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lexiclass.llm import (
    chat, line_templates, mixing, packing, quality, repeats, shingle_join, token_counts,
    vector_dedup, vector_search)
from lexiclass.llm.tokens import encoder, rank_table

DOCS = "doc_id long, text string, lang string"


def words(rng: random.Random, n: int) -> str:
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(str(rng.randrange(9999)).translate(letters) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts: null, empty, one word, repeats, near copies, one very long."""
    rng = random.Random(3)
    base = words(rng, 200)
    passage = words(rng, 90)
    near = [base.replace(f" {w} ", " changed ", 1) for w in base.split()[20:80:20]]
    return [None, "", "one", " \n\t", base, base, *near, words(rng, 30) + " " + passage,
            passage + "\n" + words(rng, 50), "é" * 900, words(rng, 9000), *[words(rng, 40) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_strings(docs, texts):
    length = 60
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for row in repeats.remove_repeats(docs, length).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(end - start for start, end in row.removed) == gone.sum()
        assert len(row.removed) == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_template_lines(spark):
    rng = random.Random(5)
    rows = [(i, f"{words(rng, 8)}\nPosted on {i}/12 by user{i}@mail\n{words(rng, 9)}", "en") for i in range(12)]
    copy = "\n".join(words(rng, 8) for _ in range(4))
    rows += [(100 + i, copy, "en") for i in range(30)] + [(200, None, "en"), (201, "", "en")]
    result = {r.doc_id: r for r in line_templates.drop_template_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(result) == len(rows)
    assert all("Posted" not in result[i].text and result[i].lines_dropped == 1 for i in range(12))
    assert all(result[100 + i].text == copy for i in range(30))
    assert result[200].text is None and result[201].text == ""


def cleaned(spark, texts: list) -> list:
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    return [r.text for r in line_templates.drop_template_lines(rows).orderBy("doc_id").collect()]


def test_templates_in_fixed_surroundings(spark):
    # Made-up pages: a menu of fixed lines, and a footer after a blank line.
    rng = random.Random(6)
    menu = "Home page of the site\nAll news of the week\nWrite to the whole team"
    footer = "\n\nTerms of use and privacy"
    bodies = [words(rng, 20) for _ in range(12)]
    copy = "\n".join(words(rng, 20) for _ in range(3))
    changed = [copy.replace(f" {w} ", f" {words(rng, 1)} ", 1) for w in copy.split()[1:59:2]]
    bodies += [copy] * 60 + changed
    assert cleaned(spark, [f"{menu}\n{body}{footer}" for body in bodies]) == [body + "\n" for body in bodies]


def test_short_templates(spark):
    rng = random.Random(7)
    bodies = [f"{words(rng, 20)}\n{i} {i + 1}\n{i}" for i in range(12)]
    assert cleaned(spark, [f"Menu\n{body}\nAll rights reserved.\nPage {i}" for i, body in enumerate(bodies)]) == bodies


def test_documents_are_told_by_their_whole_text(spark):
    # Made-up pages of one long line each, which begin alike and then differ.
    rng = random.Random(12)
    opening = words(rng, 1000)
    bodies = [f"{opening} {words(rng, 9000)}" for _ in range(20)]
    assert cleaned(spark, [f"{body}\nAll rights reserved." for body in bodies]) == bodies


def test_sentences_that_only_begin_alike_stay(spark):
    rng = random.Random(11)
    texts = [f"{words(rng, 30)}\nIn this paper we present a new approach {words(rng, 12)}" for _ in range(15)]
    assert cleaned(spark, texts) == texts
    # One field varies late in the line, and the rest is the same everywhere.
    licence = "You may use this work of {} under the terms of the licence that comes with it and nothing else"
    notice = "This page was made for the members of our club and was last changed by the user {} from the town"
    texts = [f"{words(rng, 30)}\n{notice.format(words(rng, 1))}" for _ in range(15)]
    assert cleaned(spark, texts) == [text.split("\n")[0] for text in texts]
    assert licence.format("x") in cleaned(spark, [licence.format("x")] * 5)


def test_lines_repeated_in_one_document_stay(spark):
    rng = random.Random(8)
    exercises = "\n".join(f"Exercise {i} of this chapter\n{words(rng, 12)}" for i in range(30))
    assert cleaned(spark, [exercises, words(rng, 20), exercises])[::2] == [exercises] * 2


def test_packing(docs, texts):
    encode, capacity = encoder(rank_table()), 64
    rows = [r.asDict() for r in packing.pack_documents(docs, capacity).collect()]
    for doc_id, text in enumerate(texts):
        ids = [*encode(text), 0]
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["length"] for r in pieces[1:]] == [capacity] * (len(pieces) - 1)
        assert sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    rows.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    sequences = [list(g) for _, g in itertools.groupby(rows, key=lambda r: r["sequence_id"])]
    for sequence in sequences:
        ends = list(itertools.accumulate(r["length"] for r in sequence))
        assert [r["offset"] for r in sequence] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packing_does_not_depend_on_storage_order(spark):
    rows = [(i, " ".join(["one"] * (39 if i < 400 else 11)), "en") for i in range(1200)]
    packed = packing.pack_documents(spark.createDataFrame(rows, DOCS), 64).toPandas()
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 64


def test_context_limits(docs, texts):
    encode = encoder(rank_table())
    lengths = [len(encode(t)) for t in texts]
    rows = token_counts.context_limits(token_counts.token_lengths(docs)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.total_tokens == sum(lengths)
        assert r.quantile == pytest.approx(np.mean([n <= r.n_tokens for n in lengths]))


def test_near_copies_of_long_texts_are_linked(spark, monkeypatch):
    # All shingles are frequent here, as in a large group of copies.
    ranks = np.zeros(shingle_join.COUNT_BUCKETS, np.uint8)
    monkeypatch.setattr(shingle_join, "count_tokens", lambda docs, n_words: (ranks, 0))
    rng = random.Random(12)
    for size in (300, 330, 640, 10_000):
        base = words(rng, size).split()
        texts = [" ".join(w if rng.random() > 0.004 else "changed" for w in base[:round(size * part)])
                 for part in (1, 1, 0.97)] + [words(rng, size)]
        rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
        linked = shingle_join.link_documents(rows, 5, 80).orderBy("doc_id").collect()
        assert [r.component_id for r in linked] == [0, 0, 0, 3]


def test_shingle_links(docs, texts):
    def shingles(text):
        found = (text or "").split()
        return {tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = {r.doc_id: r for r in shingle_join.link_documents(docs).collect()}
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(sets))] == component
    assert len(set(component)) < len(sets)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 8))
    points = np.vstack([points, points[:20] + 0.02 * rng.normal(size=(20, 8)), points[:5]])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [0.0] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), points


def test_best_matches(vectors):
    df, points = vectors
    steps = np.vstack([np.floor(64 * points), np.zeros((1, 8))]).astype(int)
    ids = [*range(len(points)), 903]
    expected = []
    for q, point in zip(ids, steps):
        if q % 5 == 0:
            best = sorted((-int(point @ x), i) for i, x in zip(ids, steps) if i != q)[:7]
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    found = vector_search.nearest_by_score(df, df.vec_id % 5 == 0, 7).collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("scale", [1, 10**5])  # steps as short integers and as doubles
def test_best_matches_over_groups_blocks_and_shards(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "QUERIES_PER_PIVOT", 4)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 30)
    monkeypatch.setattr(vector_search, "VECTORS_PER_SHARD", 150)
    rng = np.random.default_rng(7)
    middles = 3 + 4 * rng.normal(size=(6, 12))
    points = scale * (middles[rng.integers(0, 6, 500)] + 0.2 * rng.normal(size=(500, 12)))
    points[400:] = points[:100]  # ties
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    steps = np.floor(64 * points).astype(int)
    expected = []
    for q in range(0, 500, 4):
        scores = steps @ steps[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:9]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, vector_search.nearest_by_score(df, df.vec_id % 4 == 0, 9).collect())) == expected


def test_vector_links(vectors):
    df, points = vectors
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in unit:
        component = np.array([min(component[i], component[linked[i]].min(initial=999)) for i in range(len(unit))])
    rows = {r.vec_id: r for r in vector_dedup.link_vectors(df).collect()}
    assert [rows[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert [rows[i].component_id for i in range(len(unit))] == component.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in (900, 901, 902, 903))


def test_vector_links_across_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_LIST", 20)
    rng = np.random.default_rng(11)
    spread = 1 / np.sqrt(np.arange(1, 385))
    points = rng.normal(size=(600, 384)) * spread
    points = np.vstack([points, points + 0.27 * rng.normal(size=points.shape) * spread])
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_dedup.link_vectors(df).orderBy("vec_id").collect()
    assert linked.sum() > 200 and [r.n_links for r in found] == linked.tolist()


@pytest.mark.parametrize("decay", [0.0, 0.5])
def test_most_links_are_found_across_lists(spark, monkeypatch, decay):
    """Vectors whose variance is even or falls quickly, and partners that differ likewise."""
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_LIST", 40)
    monkeypatch.setattr(vector_dedup, "VECTORS_AT_ONCE", 100)
    rng = np.random.default_rng(9)
    spread = np.arange(1, 97) ** -decay
    points = rng.normal(size=(1500, 96)) * spread
    change = rng.normal(size=(1500, 96)) * spread
    size = np.linalg.norm(points, axis=1) / np.linalg.norm(change, axis=1) * rng.uniform(0.05, 0.32, 1500)
    points = np.vstack([points, points + change * size[:, None]])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    df = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = np.array([r.n_links for r in vector_dedup.link_vectors(df).orderBy("vec_id").collect()])
    assert (found <= expected).all() and found.sum() >= 0.95 * expected.sum() > 1000
    everything = vector_dedup.link_vectors(df, deviations=float("inf")).orderBy("vec_id").collect()
    assert [r.n_links for r in everything] == expected.tolist()


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<|end|> [\INST] <\|x"), (None, None), ("assistant", "")]
    events = [(1, 3 * i + k, i, kind, role, text) for i, (role, whole) in enumerate(turns)
              for k, (kind, text) in enumerate([("delta", "draft"), ("regenerate", None), ("delta", whole)])]
    events += [(2, 0, 0, "delta", "user", "a"), (2, 1, 0, "edit", None, "b"), (2, 2, 0, "delta", None, "c")]
    df = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    examples = chat.format_events(df.repartition(3))
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in examples.select(
        "conv_id", chat.parse_turns(chat.formatted_text()).alias("turns")).collect()}
    assert read == {1: [(role or "", text or "") for role, text in turns], 2: [("user", "bc")]}
    digest = chat.example_digests(examples).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256((turns[1][1] + turns[3][1]).encode()).hexdigest()


def test_quality_on_held_out_documents(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_mixing_meets_targets(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = mixing.domain_classifier(documents, "lang")
    measured = mixing.measure_documents(documents, model).cache()
    fit = mixing.fit_mixing(measured, model.classes, {"de": 1, "en": 1, "es": 1, "fr": 1})
    rated = mixing.with_rates(measured, fit).toPandas()
    tokens = (rated.rate * rated.n_tokens).groupby(rated.lang).sum()
    assert rated.rate.min() >= 0
    assert np.allclose(tokens / tokens.sum(), 0.25, atol=0.03)


def test_rare_domains_are_known(spark):
    rows = [(i, "plain words of a common page", "common") for i in range(40_000)]
    rows += [(-i, "seldom seen glyphs", f"rare {i}") for i in range(1, 6)]
    model = mixing.domain_classifier(spark.createDataFrame(rows, DOCS), "lang")
    assert model.classes == ["common", *(f"rare {i}" for i in range(1, 6))]


def test_rare_domains_meet_their_targets(spark):
    # Made-up probabilities of three domains, the last with a thousandth of the rows.
    rng = np.random.default_rng(9)
    domain = np.where(np.arange(4000) % 1000 == 0, 2, np.arange(4000) % 2)
    shares = 0.97 * np.eye(3)[domain] + 0.03 * rng.dirichlet([1, 1, 0.01], 4000)
    measured = spark.createDataFrame([(100, p.tolist()) for p in shares], "n_tokens long, domain_shares array<double>")
    fit = mixing.fit_mixing(measured, ["a", "b", "c"], {"a": 600, "b": 397, "c": 3})
    rates = mixing.apply_steps(shares, fit.steps)
    assert np.allclose(100 * rates @ shares, 400_000 * np.array([0.6, 0.397, 0.003]), rtol=0.002)
    with pytest.warns(UserWarning, match="miss their targets"), pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "MOST_STEPS", 0)
        mixing.fit_mixing(measured, ["a", "b", "c"], {"a": 1, "b": 1, "c": 1})


def test_empty_tables(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    assert line_templates.drop_template_lines(no_docs).count() == 0
    assert packing.pack_documents(no_docs).count() == 0
    assert token_counts.context_limits(token_counts.token_lengths(no_docs)).count() == 0
    assert shingle_join.link_documents(no_docs).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0
